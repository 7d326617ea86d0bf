"""Map loaded source rows onto the unified schema and union them.

Unified columns: ``dataset_source, source_row_id``, the seven shared features (double) and
``burnout_target`` (int).  Sources that read the same table with the same mapping (the two
burnout names) share one scan: each row is emitted once per name.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskframe.functions.columns import flag_to_int, recode
from riskframe.session import path_exists, write_parts
from riskframe.sources.registry import (
    FEATURES,
    KEY_COL,
    SOURCE_COL,
    SOURCES,
    TARGET,
    SourceSpec,
)

UNIFIED_COLUMNS: tuple[str, ...] = (SOURCE_COL, KEY_COL, *FEATURES, TARGET)


def _is_text(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, StringType)


def feature_expr(df: DataFrame, s: SourceSpec, feature: str) -> Column:
    """The unified value of ``feature`` for rows of source ``s``."""
    rule = s.recodes.get(feature)
    column = s.features.get(feature)
    if column is None:
        if rule is not None:
            return F.lit(float(rule.default))
        return F.lit(None).cast("double")
    if rule is not None:
        if _is_text(df, column):
            return recode(F.col(column), rule.codes, rule.default)
        return F.lit(float(rule.default))
    return F.col(column).cast("double")


def target_expr(s: SourceSpec) -> Column:
    """Binary target; a null or NaN source value gives 0, a source without target gives null."""
    if s.target_column is None or s.target is None:
        return F.lit(None).cast("int")
    return flag_to_int(s.target(F.col(s.target_column)))


def unify_source(df: DataFrame, s: SourceSpec, names: list[str] | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Project one source's loaded rows to the unified schema.

    With several ``names`` (sources sharing table and mapping) each row appears once per name
    from a single scan.  The source's columns in ``keep`` follow as they are.
    """
    names = names or [s.name]
    source = F.lit(names[0]) if len(names) == 1 else F.explode(F.array(*[F.lit(n) for n in names]))
    return df.select(
        source.alias(SOURCE_COL),
        F.col(s.key).cast("long").alias(KEY_COL),
        *[feature_expr(df, s, f).alias(f) for f in FEATURES],
        target_expr(s).alias(TARGET),
        *(keep or []),
    )


def group_shared(specs: tuple[SourceSpec, ...]) -> list[tuple[SourceSpec, list[str]]]:
    """Group sources with equal mappings over the same table, keeping registry order."""
    groups: dict[tuple, tuple[SourceSpec, list[str]]] = {}
    for s in specs:
        groups.setdefault(s.signature(), (s, []))[1].append(s.name)
    return list(groups.values())


def union_sources(tables: dict[str, DataFrame],
                  specs: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Union of every loaded source in unified form; duplicates are kept."""
    present = tuple(s for s in specs if s.name in tables)
    if not present:
        raise ValueError("no source is loaded")
    parts = [unify_source(tables[names[0]], s, names) for s, names in group_shared(present)]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def derive_target(tables: dict[str, DataFrame],
                  specs: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Per loaded row: source, row key and the binary target by the source's own rule."""
    return union_sources(tables, specs).select(SOURCE_COL, KEY_COL, TARGET)


def recode_report(tables: dict[str, DataFrame],
                  specs: tuple[SourceSpec, ...] = SOURCES) -> DataFrame:
    """Every raw value of the recoded features per source, with its code and row count.

    ``work_setup`` is listed for every source, ``support`` where the source column is text
    and ``stress_level`` where it is text with a recode.  The raw value is the source text,
    numbers rendered as text and an absent column as null.
    """
    parts = []
    for s, names in group_shared(tuple(x for x in specs if x.name in tables)):
        df = tables[names[0]]
        wanted = ["work_setup"] + [
            f for f in ("support", "stress_level")
            if f in s.recodes and f in s.features and _is_text(df, s.features[f])
        ]
        for feature in wanted:
            column = s.features.get(feature)
            raw = F.col(column).cast("string") if column else F.lit(None).cast("string")
            counted = (df.select(raw.alias("raw_value"),
                                 feature_expr(df, s, feature).alias("code"))
                       .groupBy("raw_value", "code").agg(F.count(F.lit(1)).alias("n_rows")))
            source = F.explode(F.array(*[F.lit(n) for n in names])) if len(names) > 1 else F.lit(names[0])
            parts.append(counted.select(source.alias(SOURCE_COL), F.lit(feature).alias("feature"),
                                        "raw_value", "code", "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def write_unified(unified: DataFrame, path: str) -> None:
    """Write the unified table partitioned by source; a rerun replaces it."""
    write_parts(unified, SOURCE_COL, path)


def arrivals_path(path: str) -> str:
    """Folder of the rows that streams append to the unified table at ``path``."""
    return f"{path.rstrip('/')}_arrivals"


def read_unified(spark, path: str) -> DataFrame:
    """Read a written unified table back in its column order, with the rows appended since."""
    schema = ", ".join([f"{KEY_COL} long", *[f"{f} double" for f in FEATURES], f"{TARGET} int", f"{SOURCE_COL} string"])
    parts = [spark.read.schema(schema).parquet(p).select(*UNIFIED_COLUMNS)
             for p in (path, arrivals_path(path)) if path_exists(spark, p)]
    if not parts:
        raise FileNotFoundError(f"no unified table at {path}")
    return reduce(DataFrame.unionByName, parts)
