"""SQL statements of what the cleaning queries return, for checking them
with an independent engine over the same tables.

They are written as recode-then-filter, the literal reading of the codebook,
while the Spark queries filter raw columns first; agreement shows the two
orders give the same rows.
"""

# The 25 answers of the rows the codebook keeps, recoded, with resp_id and
# the provenance columns that reports group by.
CLEANED_RESPONSES_CTE = """
complete AS (
  SELECT * FROM responses
  WHERE DIABETE3 IS NOT NULL AND NOT isnan(DIABETE3) AND _BMI5 IS NOT NULL AND NOT isnan(_BMI5)
    AND _RFBMI5 IS NOT NULL AND NOT isnan(_RFBMI5) AND _RFHYPE5 IS NOT NULL AND NOT isnan(_RFHYPE5)
    AND TOLDHI2 IS NOT NULL AND NOT isnan(TOLDHI2) AND _CHOLCHK IS NOT NULL AND NOT isnan(_CHOLCHK)
    AND CHCKIDNY IS NOT NULL AND NOT isnan(CHCKIDNY) AND SMOKE100 IS NOT NULL AND NOT isnan(SMOKE100)
    AND _RFDRHV5 IS NOT NULL AND NOT isnan(_RFDRHV5) AND CVDSTRK3 IS NOT NULL AND NOT isnan(CVDSTRK3)
    AND _MICHD IS NOT NULL AND NOT isnan(_MICHD) AND _TOTINDA IS NOT NULL AND NOT isnan(_TOTINDA)
    AND _FRTLT1 IS NOT NULL AND NOT isnan(_FRTLT1) AND _VEGLT1 IS NOT NULL AND NOT isnan(_VEGLT1)
    AND GENHLTH IS NOT NULL AND NOT isnan(GENHLTH) AND PHYSHLTH IS NOT NULL AND NOT isnan(PHYSHLTH)
    AND MENTHLTH IS NOT NULL AND NOT isnan(MENTHLTH) AND DIFFWALK IS NOT NULL AND NOT isnan(DIFFWALK)
    AND HLTHPLN1 IS NOT NULL AND NOT isnan(HLTHPLN1) AND MEDCOST IS NOT NULL AND NOT isnan(MEDCOST)
    AND CHECKUP1 IS NOT NULL AND NOT isnan(CHECKUP1) AND SEX IS NOT NULL AND NOT isnan(SEX)
    AND _AGEG5YR IS NOT NULL AND NOT isnan(_AGEG5YR) AND EDUCA IS NOT NULL AND NOT isnan(EDUCA)
    AND INCOME2 IS NOT NULL AND NOT isnan(INCOME2)
),
recoded AS (
  SELECT resp_id, survey_year, state_code, final_weight, source_file,
    CASE WHEN DIABETE3 = 2 THEN 0 WHEN DIABETE3 = 3 THEN 0 WHEN DIABETE3 = 1 THEN 1 WHEN DIABETE3 = 4 THEN 1 ELSE DIABETE3 END::DOUBLE AS DIABETE3,
    _BMI5,
    CASE WHEN _RFBMI5 = 1 THEN 0 WHEN _RFBMI5 = 2 THEN 1 ELSE _RFHYPE5 END::DOUBLE AS _RFBMI5,
    CASE WHEN _RFHYPE5 = 1 THEN 0 WHEN _RFHYPE5 = 2 THEN 1 ELSE _RFHYPE5 END::DOUBLE AS _RFHYPE5,
    CASE WHEN TOLDHI2 = 2 THEN 0 ELSE TOLDHI2 END::DOUBLE AS TOLDHI2,
    CASE WHEN _CHOLCHK = 2 THEN 0 WHEN _CHOLCHK = 3 THEN 0 ELSE _CHOLCHK END::DOUBLE AS _CHOLCHK,
    CASE WHEN CHCKIDNY = 2 THEN 0 ELSE CHCKIDNY END::DOUBLE AS CHCKIDNY,
    CASE WHEN SMOKE100 = 2 THEN 0 ELSE SMOKE100 END::DOUBLE AS SMOKE100,
    CASE WHEN _RFDRHV5 = 1 THEN 0 WHEN _RFDRHV5 = 2 THEN 1 ELSE _RFDRHV5 END::DOUBLE AS _RFDRHV5,
    CASE WHEN CVDSTRK3 = 2 THEN 0 ELSE CVDSTRK3 END::DOUBLE AS CVDSTRK3,
    _MICHD,
    CASE WHEN _TOTINDA = 2 THEN 0 ELSE _TOTINDA END::DOUBLE AS _TOTINDA,
    CASE WHEN _FRTLT1 = 2 THEN 0 ELSE _FRTLT1 END::DOUBLE AS _FRTLT1,
    CASE WHEN _VEGLT1 = 2 THEN 0 ELSE _VEGLT1 END::DOUBLE AS _VEGLT1,
    GENHLTH,
    CASE WHEN PHYSHLTH = 88 THEN 0 ELSE PHYSHLTH END::DOUBLE AS PHYSHLTH,
    CASE WHEN MENTHLTH = 88 THEN 0 ELSE MENTHLTH END::DOUBLE AS MENTHLTH,
    CASE WHEN DIFFWALK = 2 THEN 0 ELSE DIFFWALK END::DOUBLE AS DIFFWALK,
    CASE WHEN HLTHPLN1 = 2 THEN 0 ELSE HLTHPLN1 END::DOUBLE AS HLTHPLN1,
    CASE WHEN MEDCOST = 2 THEN 0 ELSE MEDCOST END::DOUBLE AS MEDCOST,
    CASE WHEN CHECKUP1 = 8 THEN 0 ELSE CHECKUP1 END::DOUBLE AS CHECKUP1,
    CASE WHEN SEX = 2 THEN 0 ELSE SEX END::DOUBLE AS SEX,
    _AGEG5YR, EDUCA, INCOME2
  FROM complete
),
cleaned AS (
  SELECT * FROM recoded
  WHERE DIABETE3 NOT IN (7, 9) AND _RFBMI5 <> 9 AND _RFHYPE5 <> 9 AND TOLDHI2 NOT IN (7, 9)
    AND _CHOLCHK <> 9 AND CHCKIDNY NOT IN (7, 9) AND SMOKE100 NOT IN (7, 9) AND _RFDRHV5 <> 9
    AND CVDSTRK3 NOT IN (7, 9) AND _TOTINDA <> 9 AND _FRTLT1 <> 9 AND _VEGLT1 <> 9
    AND GENHLTH NOT IN (7, 9) AND PHYSHLTH NOT IN (77, 99) AND MENTHLTH NOT IN (77, 99)
    AND DIFFWALK NOT IN (7, 9) AND HLTHPLN1 NOT IN (7, 9) AND MEDCOST NOT IN (7, 9)
    AND CHECKUP1 <> 9 AND SEX <> 9 AND _AGEG5YR <> 14 AND EDUCA <> 9 AND INCOME2 NOT IN (77, 99)
)
"""

ANSWERS = (
    "DIABETE3, _BMI5, _RFBMI5, _RFHYPE5, TOLDHI2, _CHOLCHK, CHCKIDNY, SMOKE100, _RFDRHV5, CVDSTRK3, "
    "_MICHD, _TOTINDA, _FRTLT1, _VEGLT1, GENHLTH, PHYSHLTH, MENTHLTH, DIFFWALK, HLTHPLN1, MEDCOST, "
    "CHECKUP1, SEX, _AGEG5YR, EDUCA, INCOME2"
)

CLEAN_SURVEY_SQL = f"WITH {CLEANED_RESPONSES_CTE} SELECT resp_id, {ANSWERS} FROM cleaned"

PROJECT_SURVEY_COLUMNS_SQL = f"SELECT {ANSWERS} FROM responses"

DROP_INCOMPLETE_ROWS_SQL = f"WITH {CLEANED_RESPONSES_CTE} SELECT * FROM complete"

RECODE_BMI_FLAG_FALLBACK_SQL = """
SELECT resp_id, _RFBMI5, _RFHYPE5,
  CASE WHEN _RFBMI5 IS NULL THEN NULL WHEN _RFBMI5 = 1 THEN 0 WHEN _RFBMI5 = 2 THEN 1 ELSE _RFHYPE5 END::DOUBLE AS bmi_flag
FROM responses
"""

DROP_SENTINEL_ROWS_SQL = """
SELECT * FROM responses
WHERE DIABETE3 NOT IN (7, 9) AND TOLDHI2 NOT IN (7, 9) AND CHCKIDNY NOT IN (7, 9)
  AND SMOKE100 NOT IN (7, 9) AND CVDSTRK3 NOT IN (7, 9) AND DIFFWALK NOT IN (7, 9)
  AND HLTHPLN1 NOT IN (7, 9) AND MEDCOST NOT IN (7, 9) AND GENHLTH NOT IN (7, 9)
  AND _RFHYPE5 <> 9 AND _CHOLCHK <> 9 AND _RFDRHV5 <> 9 AND _TOTINDA <> 9 AND _FRTLT1 <> 9
  AND _VEGLT1 <> 9 AND CHECKUP1 <> 9 AND SEX <> 9 AND EDUCA <> 9
  AND PHYSHLTH NOT IN (77, 99) AND MENTHLTH NOT IN (77, 99) AND INCOME2 NOT IN (77, 99)
  AND _AGEG5YR <> 14
"""

DEDUPE_RESPONSES_SQL = "SELECT DISTINCT * FROM responses"

RESPONDENT_COUNTS_BY_YEAR_STATE_SQL = """
SELECT survey_year, state_code, count(*)::BIGINT AS n_rows, count(DISTINCT resp_id)::BIGINT AS n_respondents
FROM responses GROUP BY survey_year, state_code
"""

LOAD_ACCOUNTING_BY_FILE_SQL = f"""
WITH {CLEANED_RESPONSES_CTE},
firsts AS (SELECT source_file, min(loaded_ts) AS first_ts FROM responses GROUP BY source_file),
base AS (
  SELECT r.source_file, count(*)::BIGINT AS n_rows, count(DISTINCT r.resp_id)::BIGINT AS n_respondents,
         count_if(r.loaded_ts > f.first_ts + INTERVAL 365 DAY)::BIGINT AS n_late
  FROM responses r JOIN firsts f USING (source_file) GROUP BY r.source_file
),
comp AS (SELECT source_file, count(*)::BIGINT AS n FROM complete GROUP BY source_file),
cl AS (SELECT source_file, count(*)::BIGINT AS n FROM cleaned GROUP BY source_file)
SELECT b.source_file, b.n_rows, b.n_respondents, coalesce(comp.n, 0)::BIGINT AS n_complete,
       coalesce(cl.n, 0)::BIGINT AS n_clean, b.n_late
FROM base b LEFT JOIN comp USING (source_file) LEFT JOIN cl USING (source_file)
"""

# Every row, each answer recoded from its raw value (NULL stays NULL).
RECODE_SURVEY_CODES_SQL = """
SELECT resp_id,
  CASE WHEN DIABETE3 = 2 THEN 0 WHEN DIABETE3 = 3 THEN 0 WHEN DIABETE3 = 1 THEN 1 WHEN DIABETE3 = 4 THEN 1 ELSE DIABETE3 END::DOUBLE AS DIABETE3,
  _BMI5,
  CASE WHEN _RFBMI5 IS NULL THEN NULL WHEN _RFBMI5 = 1 THEN 0 WHEN _RFBMI5 = 2 THEN 1 ELSE _RFHYPE5 END::DOUBLE AS _RFBMI5,
  CASE WHEN _RFHYPE5 = 1 THEN 0 WHEN _RFHYPE5 = 2 THEN 1 ELSE _RFHYPE5 END::DOUBLE AS _RFHYPE5,
  CASE WHEN TOLDHI2 = 2 THEN 0 ELSE TOLDHI2 END::DOUBLE AS TOLDHI2,
  CASE WHEN _CHOLCHK = 2 THEN 0 WHEN _CHOLCHK = 3 THEN 0 ELSE _CHOLCHK END::DOUBLE AS _CHOLCHK,
  CASE WHEN CHCKIDNY = 2 THEN 0 ELSE CHCKIDNY END::DOUBLE AS CHCKIDNY,
  CASE WHEN SMOKE100 = 2 THEN 0 ELSE SMOKE100 END::DOUBLE AS SMOKE100,
  CASE WHEN _RFDRHV5 = 1 THEN 0 WHEN _RFDRHV5 = 2 THEN 1 ELSE _RFDRHV5 END::DOUBLE AS _RFDRHV5,
  CASE WHEN CVDSTRK3 = 2 THEN 0 ELSE CVDSTRK3 END::DOUBLE AS CVDSTRK3,
  _MICHD,
  CASE WHEN _TOTINDA = 2 THEN 0 ELSE _TOTINDA END::DOUBLE AS _TOTINDA,
  CASE WHEN _FRTLT1 = 2 THEN 0 ELSE _FRTLT1 END::DOUBLE AS _FRTLT1,
  CASE WHEN _VEGLT1 = 2 THEN 0 ELSE _VEGLT1 END::DOUBLE AS _VEGLT1,
  GENHLTH,
  CASE WHEN PHYSHLTH = 88 THEN 0 ELSE PHYSHLTH END::DOUBLE AS PHYSHLTH,
  CASE WHEN MENTHLTH = 88 THEN 0 ELSE MENTHLTH END::DOUBLE AS MENTHLTH,
  CASE WHEN DIFFWALK = 2 THEN 0 ELSE DIFFWALK END::DOUBLE AS DIFFWALK,
  CASE WHEN HLTHPLN1 = 2 THEN 0 ELSE HLTHPLN1 END::DOUBLE AS HLTHPLN1,
  CASE WHEN MEDCOST = 2 THEN 0 ELSE MEDCOST END::DOUBLE AS MEDCOST,
  CASE WHEN CHECKUP1 = 8 THEN 0 ELSE CHECKUP1 END::DOUBLE AS CHECKUP1,
  CASE WHEN SEX = 2 THEN 0 ELSE SEX END::DOUBLE AS SEX,
  _AGEG5YR, EDUCA, INCOME2
FROM responses
"""

# The corrected codebook: clean rows whose raw overweight code is 1 or 2 and
# whose 25 raw answers are whole numbers, recoded without the fallback, as INT.
CLEAN_SURVEY_STRICT_SQL = f"""
WITH {CLEANED_RESPONSES_CTE},
raw_ok AS (
  SELECT resp_id FROM complete
  WHERE _RFBMI5 IN (1, 2)
    AND DIABETE3 = floor(DIABETE3) AND _BMI5 = floor(_BMI5) AND _RFBMI5 = floor(_RFBMI5) AND _RFHYPE5 = floor(_RFHYPE5)
    AND TOLDHI2 = floor(TOLDHI2) AND _CHOLCHK = floor(_CHOLCHK) AND CHCKIDNY = floor(CHCKIDNY) AND SMOKE100 = floor(SMOKE100)
    AND _RFDRHV5 = floor(_RFDRHV5) AND CVDSTRK3 = floor(CVDSTRK3) AND _MICHD = floor(_MICHD) AND _TOTINDA = floor(_TOTINDA)
    AND _FRTLT1 = floor(_FRTLT1) AND _VEGLT1 = floor(_VEGLT1) AND GENHLTH = floor(GENHLTH) AND PHYSHLTH = floor(PHYSHLTH)
    AND MENTHLTH = floor(MENTHLTH) AND DIFFWALK = floor(DIFFWALK) AND HLTHPLN1 = floor(HLTHPLN1) AND MEDCOST = floor(MEDCOST)
    AND CHECKUP1 = floor(CHECKUP1) AND SEX = floor(SEX) AND _AGEG5YR = floor(_AGEG5YR) AND EDUCA = floor(EDUCA)
    AND INCOME2 = floor(INCOME2)
),
strict AS (
  SELECT * FROM cleaned c WHERE EXISTS (SELECT 1 FROM raw_ok r WHERE r.resp_id = c.resp_id)
)
SELECT resp_id, """ + ", ".join(f"{c}::INTEGER AS {c}" for c in (
    "DIABETE3", "_BMI5", "_RFBMI5", "_RFHYPE5", "TOLDHI2", "_CHOLCHK", "CHCKIDNY", "SMOKE100", "_RFDRHV5",
    "CVDSTRK3", "_MICHD", "_TOTINDA", "_FRTLT1", "_VEGLT1", "GENHLTH", "PHYSHLTH", "MENTHLTH", "DIFFWALK",
    "HLTHPLN1", "MEDCOST", "CHECKUP1", "SEX", "_AGEG5YR", "EDUCA", "INCOME2")) + """
FROM strict
"""

# Per answer column: rows, NULLs, and values that are NaN, negative or fractional.
CODE_DOMAIN_VIOLATIONS_SQL = """
WITH src AS (SELECT DIABETE3, _BMI5, _RFBMI5, _RFHYPE5, TOLDHI2, _CHOLCHK, CHCKIDNY, SMOKE100, _RFDRHV5,
                    CVDSTRK3, _MICHD, _TOTINDA, _FRTLT1, _VEGLT1, GENHLTH, PHYSHLTH, MENTHLTH, DIFFWALK,
                    HLTHPLN1, MEDCOST, CHECKUP1, SEX, _AGEG5YR, EDUCA, INCOME2 FROM responses),
long AS (
  SELECT * FROM src UNPIVOT INCLUDE NULLS (v FOR column_name IN (
    DIABETE3, _BMI5, _RFBMI5, _RFHYPE5, TOLDHI2, _CHOLCHK, CHCKIDNY, SMOKE100, _RFDRHV5, CVDSTRK3, _MICHD,
    _TOTINDA, _FRTLT1, _VEGLT1, GENHLTH, PHYSHLTH, MENTHLTH, DIFFWALK, HLTHPLN1, MEDCOST, CHECKUP1, SEX,
    _AGEG5YR, EDUCA, INCOME2))
)
SELECT column_name, count(*)::BIGINT AS n_rows, count_if(v IS NULL)::BIGINT AS n_null,
  count_if(v IS NOT NULL AND (isnan(v) OR v < 0 OR v <> floor(v)))::BIGINT AS n_invalid
FROM long GROUP BY column_name
"""

# Rows per answer column and raw value, NULL and NaN included as values.
CODE_FREQUENCY_PROFILE_SQL = CODE_DOMAIN_VIOLATIONS_SQL.split("SELECT column_name, count(*)")[0] + """
SELECT column_name, v AS value, count(*)::BIGINT AS n FROM long GROUP BY column_name, v
"""

# Rows the codebook rejects: 'incomplete', else the first failing answer in
# survey order with its raw value.
QUARANTINE_DIRTY_RESPONSES_SQL = """
WITH flagged AS (
  SELECT resp_id, DIABETE3, _RFBMI5, _RFHYPE5, TOLDHI2, _CHOLCHK, CHCKIDNY, SMOKE100, _RFDRHV5, CVDSTRK3, _TOTINDA,
    _FRTLT1, _VEGLT1, GENHLTH, PHYSHLTH, MENTHLTH, DIFFWALK, HLTHPLN1, MEDCOST, CHECKUP1, SEX, _AGEG5YR, EDUCA, INCOME2,
    (DIABETE3 IS NULL OR isnan(DIABETE3) OR _BMI5 IS NULL OR isnan(_BMI5) OR _RFBMI5 IS NULL OR isnan(_RFBMI5)
     OR _RFHYPE5 IS NULL OR isnan(_RFHYPE5) OR TOLDHI2 IS NULL OR isnan(TOLDHI2) OR _CHOLCHK IS NULL OR isnan(_CHOLCHK)
     OR CHCKIDNY IS NULL OR isnan(CHCKIDNY) OR SMOKE100 IS NULL OR isnan(SMOKE100) OR _RFDRHV5 IS NULL OR isnan(_RFDRHV5)
     OR CVDSTRK3 IS NULL OR isnan(CVDSTRK3) OR _MICHD IS NULL OR isnan(_MICHD) OR _TOTINDA IS NULL OR isnan(_TOTINDA)
     OR _FRTLT1 IS NULL OR isnan(_FRTLT1) OR _VEGLT1 IS NULL OR isnan(_VEGLT1) OR GENHLTH IS NULL OR isnan(GENHLTH)
     OR PHYSHLTH IS NULL OR isnan(PHYSHLTH) OR MENTHLTH IS NULL OR isnan(MENTHLTH) OR DIFFWALK IS NULL OR isnan(DIFFWALK)
     OR HLTHPLN1 IS NULL OR isnan(HLTHPLN1) OR MEDCOST IS NULL OR isnan(MEDCOST) OR CHECKUP1 IS NULL OR isnan(CHECKUP1)
     OR SEX IS NULL OR isnan(SEX) OR _AGEG5YR IS NULL OR isnan(_AGEG5YR) OR EDUCA IS NULL OR isnan(EDUCA)
     OR INCOME2 IS NULL OR isnan(INCOME2)) AS incomplete
  FROM responses
),
reasons AS (
  SELECT resp_id,
    CASE
      WHEN incomplete THEN 'incomplete'
      WHEN DIABETE3 IN (7, 9) THEN 'DIABETE3'
      WHEN _RFBMI5 NOT IN (1, 2) AND _RFHYPE5 = 9 THEN '_RFBMI5'
      WHEN _RFHYPE5 = 9 THEN '_RFHYPE5'
      WHEN TOLDHI2 IN (7, 9) THEN 'TOLDHI2'
      WHEN _CHOLCHK = 9 THEN '_CHOLCHK'
      WHEN CHCKIDNY IN (7, 9) THEN 'CHCKIDNY'
      WHEN SMOKE100 IN (7, 9) THEN 'SMOKE100'
      WHEN _RFDRHV5 = 9 THEN '_RFDRHV5'
      WHEN CVDSTRK3 IN (7, 9) THEN 'CVDSTRK3'
      WHEN _TOTINDA = 9 THEN '_TOTINDA'
      WHEN _FRTLT1 = 9 THEN '_FRTLT1'
      WHEN _VEGLT1 = 9 THEN '_VEGLT1'
      WHEN GENHLTH IN (7, 9) THEN 'GENHLTH'
      WHEN PHYSHLTH IN (77, 99) THEN 'PHYSHLTH'
      WHEN MENTHLTH IN (77, 99) THEN 'MENTHLTH'
      WHEN DIFFWALK IN (7, 9) THEN 'DIFFWALK'
      WHEN HLTHPLN1 IN (7, 9) THEN 'HLTHPLN1'
      WHEN MEDCOST IN (7, 9) THEN 'MEDCOST'
      WHEN CHECKUP1 = 9 THEN 'CHECKUP1'
      WHEN SEX = 9 THEN 'SEX'
      WHEN _AGEG5YR = 14 THEN '_AGEG5YR'
      WHEN EDUCA = 9 THEN 'EDUCA'
      WHEN INCOME2 IN (77, 99) THEN 'INCOME2'
    END AS reason,
    CASE
      WHEN incomplete THEN NULL
      WHEN DIABETE3 IN (7, 9) THEN DIABETE3
      WHEN _RFBMI5 NOT IN (1, 2) AND _RFHYPE5 = 9 THEN _RFBMI5
      WHEN _RFHYPE5 = 9 THEN _RFHYPE5
      WHEN TOLDHI2 IN (7, 9) THEN TOLDHI2
      WHEN _CHOLCHK = 9 THEN _CHOLCHK
      WHEN CHCKIDNY IN (7, 9) THEN CHCKIDNY
      WHEN SMOKE100 IN (7, 9) THEN SMOKE100
      WHEN _RFDRHV5 = 9 THEN _RFDRHV5
      WHEN CVDSTRK3 IN (7, 9) THEN CVDSTRK3
      WHEN _TOTINDA = 9 THEN _TOTINDA
      WHEN _FRTLT1 = 9 THEN _FRTLT1
      WHEN _VEGLT1 = 9 THEN _VEGLT1
      WHEN GENHLTH IN (7, 9) THEN GENHLTH
      WHEN PHYSHLTH IN (77, 99) THEN PHYSHLTH
      WHEN MENTHLTH IN (77, 99) THEN MENTHLTH
      WHEN DIFFWALK IN (7, 9) THEN DIFFWALK
      WHEN HLTHPLN1 IN (7, 9) THEN HLTHPLN1
      WHEN MEDCOST IN (7, 9) THEN MEDCOST
      WHEN CHECKUP1 = 9 THEN CHECKUP1
      WHEN SEX = 9 THEN SEX
      WHEN _AGEG5YR = 14 THEN _AGEG5YR
      WHEN EDUCA = 9 THEN EDUCA
      WHEN INCOME2 IN (77, 99) THEN INCOME2
    END::DOUBLE AS bad_value
  FROM flagged
)
SELECT resp_id, reason, bad_value FROM reasons WHERE reason IS NOT NULL
"""

LATE_LANDING_REPORT_SQL = """
WITH firsts AS (SELECT source_file, min(loaded_ts) AS first_ts FROM responses GROUP BY source_file)
SELECT r.source_file, date_trunc('month', r.loaded_ts)::TIMESTAMP AS landing_month, count(*)::BIGINT AS n_rows,
  count_if(r.loaded_ts > f.first_ts + INTERVAL 365 DAY)::BIGINT AS n_late
FROM responses r JOIN firsts f USING (source_file)
GROUP BY r.source_file, date_trunc('month', r.loaded_ts)
ORDER BY 1, 2
"""
