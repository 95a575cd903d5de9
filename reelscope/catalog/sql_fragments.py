"""SQL fragments shared by the reference queries of the job catalogue.

The reference queries restate each job in plain SQL for DuckDB (regex
dialect RE2) over the same tables registered as views, so the Spark jobs
can be checked against an independent engine.
"""

# The review view: each review once, double breaks replaced, null text ''.
VIEW = """SELECT DISTINCT review_id,
       coalesce(replace(review, '<br /><br />', ' '), '') AS review,
       sentiment
FROM reviews"""

# Unicode White_Space plus U+001C..U+001F, spelled out because RE2's \s
# only covers ASCII.
WHITESPACE = (r"\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
              r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}")

# Normalized word tokens of column ``review`` (word statistics).
TOKENS = ("list_filter(regexp_split_to_array(regexp_replace(lower(review), "
          "'[^a-z0-9" + WHITESPACE + "]+', '', 'g'), '[^a-z0-9]+'), lambda x: x <> '')")

# Spoiler score of column ``review``.
SPOILER_SCORE = ("(len(regexp_extract_all(upper(review), 'SPOILER')) - "
                 "len(regexp_extract_all(upper(review), 'NO SPOILER')))::INTEGER")

# A word character for search boundaries (RE2 has no lookarounds, so the
# neighbouring character is matched instead).
WORD = r"[\pL\pN_]"
NON_WORD_OR_EDGE_BEFORE = r"(^|[^\pL\pN_])"
NON_WORD_OR_EDGE_AFTER = r"($|[^\pL\pN_])"


def literal_search(term: str) -> str:
    """RE2 pattern for a literal term made of word characters at both ends."""
    return "(?i)" + NON_WORD_OR_EDGE_BEFORE + term + NON_WORD_OR_EDGE_AFTER


# Spark's default English stop-word list (StopWordsRemover), used by the
# sentiment model's tokens: the 181 entries in Spark's own order.
SPARK_ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his "
    "himself she her hers herself it its itself they them their theirs themselves what "
    "which who whom this that these those am is are was were be been being have has had "
    "having do does did doing a an the and but if or because as until while of at by for "
    "with about against between into through during before after above below to from up "
    "down in out on off over under again further then once here there when where why how "
    "all any both each few more most other some such no nor not only own same so than too "
    "very s t can will just don should now i'll you'll he'll she'll we'll they'll i'd "
    "you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've we've "
    "you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't "
    "won't wouldn't shan't shouldn't mustn't can't couldn't cannot could here's how's "
    "let's ought that's there's what's when's where's who's why's would"
).split()

_STOP_LIST = ", ".join("'" + w.replace("'", "''") + "'" for w in SPARK_ENGLISH_STOP_WORDS)

# Model tokens of column ``review``: lower-cased runs of [a-z0-9_] without
# Spark's English stop words.
MODEL_TOKENS = ("list_filter(regexp_extract_all(lower(review), '[a-z0-9_]+'), "
                "lambda x: NOT list_contains([" + _STOP_LIST + "], x))")

# Training split of review_id (seed 0, 70%).
IS_TRAIN = "(('0x' || substr(md5('0:' || review_id::VARCHAR), 1, 8))::BIGINT % 100 < 70)"

# Multinomial Naive Bayes with add-one smoothing, vocabulary over all view
# reviews, trained on training rows with a label; yields per held-out
# labelled review: review_id, label, s0, s1.
NB_HOLDOUT = """
WITH v AS (""" + VIEW + """),
tok AS (SELECT review_id, sentiment, """ + MODEL_TOKENS + """ AS t,
               CASE WHEN sentiment = 'positive' THEN 1 ELSE 0 END AS label,
               """ + IS_TRAIN + """ AS is_train FROM v),
vocab AS (SELECT DISTINCT unnest(t) AS term FROM tok),
vsize AS (SELECT count(*) AS V FROM vocab),
train AS (SELECT * FROM tok WHERE is_train AND sentiment IS NOT NULL),
prior AS (SELECT c.label,
                 ln((count(tr.review_id) + 1)::DOUBLE / ((SELECT count(*) FROM train) + 2)) AS lp
          FROM (SELECT 0 AS label UNION ALL SELECT 1) c LEFT JOIN train tr USING (label)
          GROUP BY c.label),
occ AS (SELECT label, unnest(t) AS term FROM train),
tc AS (SELECT c.label, count(o.term) AS T
       FROM (SELECT 0 AS label UNION ALL SELECT 1) c LEFT JOIN occ o USING (label) GROUP BY c.label),
ncw AS (SELECT label, term, count(*) AS n FROM occ GROUP BY label, term),
theta AS (SELECT c.label, vocab.term,
                 ln((coalesce(ncw.n, 0) + 1)::DOUBLE / (tc.T + (SELECT V FROM vsize))) AS lp
          FROM (SELECT 0 AS label UNION ALL SELECT 1) c CROSS JOIN vocab
          JOIN tc ON tc.label = c.label
          LEFT JOIN ncw ON ncw.label = c.label AND ncw.term = vocab.term),
held AS (SELECT * FROM tok WHERE NOT is_train AND sentiment IS NOT NULL),
hocc AS (SELECT review_id, unnest(t) AS term FROM held),
hs AS (SELECT h.review_id, th.label, sum(th.lp) AS s
       FROM hocc h JOIN theta th ON th.term = h.term GROUP BY h.review_id, th.label),
scores AS (SELECT held.review_id, held.label,
                  (SELECT lp FROM prior WHERE label = 0)
                    + coalesce((SELECT s FROM hs WHERE hs.review_id = held.review_id AND hs.label = 0), 0) AS s0,
                  (SELECT lp FROM prior WHERE label = 1)
                    + coalesce((SELECT s FROM hs WHERE hs.review_id = held.review_id AND hs.label = 1), 0) AS s1
           FROM held)
"""
