"""Jobs over served score payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratingflow.operators import scores as S
from ratingflow.sources.tables import Tables

PARSED_CTE = r"""
trimmed AS (
  SELECT *, regexp_replace(payload, '^\s+|\s+$', '', 'g') AS t FROM score_payloads
),
parsed AS (
  SELECT *,
    CASE WHEN json_valid(t) AND try(json_type(t)) = 'OBJECT' THEN
      CASE WHEN try(json_type(t, '$.score')) IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')
             THEN CAST(json_extract(t, '$.score') AS DOUBLE)
           WHEN try(json_type(t, '$.score')) = 'VARCHAR'
                AND regexp_full_match(json_extract_string(t, '$.score'),
                                      '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
             THEN CAST(json_extract_string(t, '$.score') AS DOUBLE)
      END
    END AS score
  FROM trimmed
),
gauged AS (
  SELECT *, CAST(floor(score * 100 / 5 + 0.5) AS INT) AS pct FROM parsed
),
banded AS (
  SELECT *, CASE WHEN pct IS NULL THEN NULL WHEN pct < 33 THEN 'low' WHEN pct <= 65 THEN 'medium'
                 ELSE 'high' END AS band,
         floor((pct + 1) / 2) / 10 AS rating
  FROM gauged
)"""

PARSE_SCORES_SQL = f"WITH {PARSED_CTE}\nSELECT payload_id, score FROM parsed"

SCORE_BANDS_SQL = f"WITH {PARSED_CTE}\nSELECT payload_id, score, pct, band, rating FROM banded"

REPORT_SELECT = """
SELECT p.payload_id, p.user_id, p.business_id, p.score, {gauge}
       u.name AS user_name, u.member_since AS user_member_since, u.review_count AS user_review_count,
       u.average_stars AS user_average_stars, u.useful AS user_useful, u.image AS user_image,
       b.name AS business_name, b.address AS business_address, b.city AS business_city,
       b.state AS business_state, b.categories AS business_categories,
       b.review_count AS business_review_count, b.stars AS business_stars, b.image AS business_image,
       struct_extract(b.hours, 'Saturday') AS business_saturday_hours
FROM banded p LEFT JOIN users u ON u.user_id = p.user_id
LEFT JOIN businesses b ON b.business_id = p.business_id"""

SCORE_REPORT_SQL = f"WITH {PARSED_CTE}\n" + REPORT_SELECT.format(gauge="")

RENDER_SCORE_PAGES_SQL = f"WITH {PARSED_CTE}\n" + REPORT_SELECT.format(gauge="p.pct, p.band, p.rating,")

SCORE_BAND_DAILY_SQL = f"""WITH {PARSED_CTE}
SELECT CAST(served_at AS DATE) AS served_date, coalesce(band, 'unscored') AS band,
       count(*) AS n_payloads, avg(score) AS mean_score
FROM banded GROUP BY 1, 2"""


def parse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.parse_scores(Tables(spark, data_dir).score_payloads)


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_bands(Tables(spark, data_dir).score_payloads)


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    return S.score_report(t.score_payloads, t.users, t.businesses)


def score_band_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.score_band_daily(Tables(spark, data_dir).score_payloads)
