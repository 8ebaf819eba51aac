"""Register the trip functions in a session so SQL can call them.

They are SQL functions (``CREATE TEMPORARY FUNCTION … RETURN <expression>``):
Spark inlines their bodies into the query plan, so calling them from SQL costs
the same as the column functions and never starts a Python worker.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from tripflow.functions.calendar import MONTH_NAMES_TR, WEEKDAY_NAMES_TR


def _map_literal(names: list[str]) -> str:
    pairs = ", ".join(f"{i + 1}, '{n}'" for i, n in enumerate(names))
    return f"map({pairs})"


_HALF_DLAT = "((radians(lat2) - radians(lat1)) / 2)"
_HALF_DLON = "((radians(lon2) - radians(lon1)) / 2)"
_A = (
    f"(sin({_HALF_DLAT}) * sin({_HALF_DLAT}) + cos(radians(lat1)) * cos(radians(lat2)) "
    f"* sin({_HALF_DLON}) * sin({_HALF_DLON}))"
)

HAVERSINE_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION haversine_distance(lon1 DOUBLE, lat1 DOUBLE, lon2 DOUBLE, lat2 DOUBLE) "
    f"RETURNS FLOAT RETURN CAST(12742.0D * asin(sqrt(CASE WHEN NOT isnan({_A}) AND {_A} > 1 THEN 1.0D ELSE {_A} END)) "
    "AS FLOAT)"
)


def _name_function(name: str, names: list[str]) -> str:
    return (
        f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(i INT) RETURNS STRING "
        f"RETURN try_element_at({_map_literal(names)}, i)"
    )


# SQL names under which the trip functions are callable.
SQL_FUNCTIONS = {
    "haversine_distance": HAVERSINE_SQL,
    "switch_tr": _name_function("switch_tr", WEEKDAY_NAMES_TR),
    "switch_day_func": _name_function("switch_day_func", WEEKDAY_NAMES_TR),
    "switch_month": _name_function("switch_month", MONTH_NAMES_TR),
}


def register_functions(spark: SparkSession) -> list[str]:
    """Make haversine_distance, switch_tr, switch_day_func and switch_month callable from SQL."""
    for statement in SQL_FUNCTIONS.values():
        spark.sql(statement)
    return list(SQL_FUNCTIONS)
