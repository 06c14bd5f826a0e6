"""Column-expression helpers: codebook recodes and predicates, hashing and
percentages.  All are built-in Spark functions, usable in any ``select``."""

from surveyspark.functions.codes import (
    all_of,
    any_of,
    complete_condition,
    first_failure,
    is_invalid_code,
    is_missing,
    is_whole_number,
    keep_condition,
    raw_drop_condition,
    recode_rule,
    recode_values,
)
from surveyspark.functions.rates import percent

__all__ = [
    "all_of", "any_of", "complete_condition", "first_failure", "is_invalid_code", "is_missing",
    "is_whole_number", "keep_condition", "raw_drop_condition", "recode_rule", "recode_values",
     "percent",
]
