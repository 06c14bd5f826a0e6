"""SQL statements of what the learning-preparation queries return, for
checking them with an independent engine.  The neighbour statement compares
every pair of minority respondents (brute force), so it suits small inputs."""

from surveyspark.codebook import FEATURE_COLUMNS
from surveyspark.plans.cleaning_sql import CLEANED_RESPONSES_CTE

_FEATURES = ", ".join(FEATURE_COLUMNS)

LEARNING_ROWS_CTE = f"""{CLEANED_RESPONSES_CTE},
learning AS (
  SELECT resp_id, [{_FEATURES}]::DOUBLE[] AS features, DIABETE3::DOUBLE AS label, {_FEATURES}
  FROM cleaned WHERE DIABETE3 IN (0, 1)
),
hashed AS (
  SELECT *, ('0x' || substr(md5('7:' || resp_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 AS u FROM learning
)"""

ASSEMBLE_FEATURES_SQL = f"WITH {LEARNING_ROWS_CTE} SELECT resp_id, features, label FROM learning"

TRAIN_TEST_SPLIT_SQL = f"""WITH {LEARNING_ROWS_CTE}
SELECT resp_id, label, CASE WHEN u < 0.2 THEN 'test' ELSE 'train' END AS split FROM hashed"""

VALIDATION_HOLDOUT_SQL = f"""WITH {LEARNING_ROWS_CTE}
SELECT resp_id, label,
  CASE WHEN u < 0.2 THEN 'test' WHEN u < 0.2 + 0.1 * (1 - 0.2) THEN 'validation' ELSE 'train' END AS split
FROM hashed"""

CLASS_BALANCE_SQL = f"""WITH {LEARNING_ROWS_CTE},
c AS (SELECT label, count(*) AS n FROM learning GROUP BY label)
SELECT label, n::BIGINT AS n, n::DOUBLE / (sum(n) OVER ())::DOUBLE AS share, ((max(n) OVER ()) - n)::BIGINT AS need
FROM c"""

FEATURE_STATISTICS_SQL = f"""WITH {LEARNING_ROWS_CTE},
long AS (UNPIVOT (SELECT {_FEATURES} FROM learning) ON {_FEATURES} INTO NAME name VALUE v),
names AS (SELECT unnest([{", ".join(repr(c) for c in FEATURE_COLUMNS)}]) AS name,
                 unnest(range(1, {len(FEATURE_COLUMNS) + 1})) AS position)
SELECT n.position::INTEGER AS position, l.name, avg(v) AS mean, stddev_samp(v) AS std, min(v)::DOUBLE AS min, max(v)::DOUBLE AS max
FROM long l JOIN names n USING (name) GROUP BY n.position, l.name"""

_SQUARED = " + ".join(f"(a.{c} - b.{c}) * (a.{c} - b.{c})" for c in FEATURE_COLUMNS)

MINORITY_NEAREST_NEIGHBOURS_SQL = f"""WITH {LEARNING_ROWS_CTE},
pts AS (SELECT DISTINCT resp_id, {_FEATURES} FROM learning WHERE label = 1),
pairs AS (
  SELECT a.resp_id, b.resp_id AS neighbour_id, ({_SQUARED})::DOUBLE AS distance
  FROM pts a JOIN pts b ON a.resp_id <> b.resp_id
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY resp_id ORDER BY distance, neighbour_id) AS rank FROM pairs
)
SELECT resp_id, rank::INTEGER AS rank, neighbour_id, distance FROM ranked WHERE rank <= 5"""
