"""Match edits against stored rows across all tables in a single join.

A *token* is the string encoding of a primary key (``stations/17``, ``route_data/4/2``) or a unique
value (``crews.crew_name/Night``). A row holds the tokens of its key and unique values, and references
those of its parents, so every cross-row constraint can be checked with a token lookup.

Only edits and the stored rows they match are encoded as strings. The stored tables are joined on
*slots*: four typed columns that can represent any key.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from switchyard.operators.edits.typed import case_by_table_sql
from switchyard.operators.frames import union_all
from switchyard.operators.skew import lookup_join, bloom_prefilter
from switchyard.schema import (
    ALL_TABLES,
    ID,
    INTEGER,
    TEXT,
    ColumnSpec,
    TableSpec,
    get_column_types,
)
from switchyard.sources.dataset import Dataset

# SQL for an edit's ``key`` token without the table name prefix.
KEY_TEXT_SQL = "substr(key, length(table_name) + 2)"

# The columns of each token kind (the prefix before the first slash). No key has two columns of the same type.
_COLUMNS_BY_TOKEN_KIND = {
    spec.name: spec.columns[: spec.key_size] for spec in ALL_TABLES
} | {
    f"{spec.name}.{column.name}": (column,)
    for spec in ALL_TABLES
    for column in spec.unique_columns
}
_SLOT_FIELD_DEFAULTS = {ID: "0L", INTEGER: "0", TEXT: "''"}
_SLOT_COLUMNS = ["kind", *(f"{name}_value" for name in _SLOT_FIELD_DEFAULTS)]


def key_token(spec: TableSpec, row: str = "") -> str:
    """Return SQL for a row's primary key token, which is null if any key column is null."""
    parts = ", '/', ".join(f"{row}{name}" for name in spec.key)
    return f"concat('{spec.name}/', {parts})"


def value_token_sql(spec: TableSpec, column: ColumnSpec, row: str = "") -> str:
    return f"concat('{spec.name}.{column.name}/', {row}{column.name})"


def parent_token_sql(column: ColumnSpec, row: str = "") -> str:
    return f"concat('{column.parent}/', {row}{column.name})"


def owner_token(spec: TableSpec, row: str = "") -> str:
    """Return SQL for the key token of the parent whose deletion cascades to this row, or null if none."""
    owner_tokens = [
        parent_token_sql(column, row) for column in spec.foreign_keys if column.cascade
    ]
    return owner_tokens[0] if owner_tokens else "CAST(NULL AS string)"


def with_key(edits: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Add a ``key`` column with each edit's primary key token."""
    return edits.selectExpr("*", f"{case_by_table_sql(specs, key_token)} AS key")


def explode_tokens(
    edits: DataFrame,
    specs: Sequence[TableSpec],
    keep_columns: Sequence[str],
    row: str = "",
) -> DataFrame:
    """Explode edits into one row per non-null token, with ``keep_columns`` and the ``token_array_sql`` fields."""
    return edits.selectExpr(
        *keep_columns, f"inline({token_array_sql(specs, row)})"
    ).where("token IS NOT NULL")


def token_array_sql(specs: Sequence[TableSpec], row: str = "") -> str:
    """Return SQL for an edit's tokens as an array of (``role``, ``column_name``, ``token``) structs.

    The role is ``key``, ``unique`` or ``parent``. ``row`` is prefixed to each column name.
    """

    def required_parent_sql(spec: TableSpec, column: ColumnSpec) -> str:
        token = parent_token_sql(column, row)
        # An update uses the primary key only for lookup, so it never sets a foreign key that is part of it.
        return f"IF(op = 'update', NULL, {token})" if column.name in spec.key else token

    def table_tokens_sql(spec: TableSpec) -> str:
        tokens = [
            ("key", spec.key[0], key_token(spec, row)),
            *(
                ("unique", column.name, value_token_sql(spec, column, row))
                for column in spec.unique_columns
            ),
            *(
                ("parent", column.name, required_parent_sql(spec, column))
                for column in spec.foreign_keys
            ),
        ]
        structs = (
            f"struct('{role}' AS role, '{column}' AS column_name, {token} AS token)"
            for role, column, token in tokens
        )
        return f"array({', '.join(structs)})"

    return case_by_table_sql(specs, table_tokens_sql)


def get_stored_versions(
    dataset: Dataset, specs: Sequence[TableSpec], tokens: DataFrame
) -> DataFrame:
    """Return the min (``one``) and max (``other``) row for each requested ``token`` that is a stored key.

    ``stored_rows`` is the key's row count, including duplicates.
    """
    tables = (
        dataset[spec.name].selectExpr(_rows([_slot_sql(spec.name)]), "*")
        for spec in specs
    )
    row = struct(*get_column_types(specs))
    by_key = _filter_by_tokens(tables, tokens).groupBy(*_SLOT_COLUMNS)
    return _slots_to_tokens(
        by_key.agg(
            F.min(row).alias("one"),
            F.max(row).alias("other"),
            count("*").alias("stored_rows"),
        )
    )


def get_stored_tokens(
    dataset: Dataset, specs: Sequence[TableSpec], tokens: DataFrame
) -> DataFrame:
    """Return each distinct requested ``token`` that is held by a stored row."""
    if not specs:
        return tokens.select("token").limit(0)
    tables = (dataset[spec.name].selectExpr(_explode_slots_sql(spec)) for spec in specs)
    return _slots_to_tokens(_filter_by_tokens(tables, tokens).distinct())


def get_stored_token_holders(
    dataset: Dataset, specs: Sequence[TableSpec], tokens: DataFrame
) -> DataFrame:
    """Return the distinct pairs of a requested ``token`` and the ``key`` of a stored row that holds it."""

    def select_holder_slots(spec: TableSpec) -> DataFrame:
        holder_sql = spec.key[0] if spec.unique_columns else "0L"
        return dataset[spec.name].selectExpr(
            _explode_slots_sql(spec), f"{holder_sql} AS holder"
        )

    kind_sql = "substring_index(token, '/', 1)"
    key_sql = f"IF(contains({kind_sql}, '.'), concat(substring_index(token, '.', 1), '/', holder), token) AS key"
    return _slots_to_tokens(
        _filter_by_tokens(map(select_holder_slots, specs), tokens).distinct()
    ).selectExpr("token", key_sql)


def find_blocking_references(
    dataset: Dataset, specs: Sequence[TableSpec], tokens: DataFrame
) -> DataFrame:
    """Find the distinct stored rows whose foreign keys block deleting a requested key of ``specs``.

    Returns the referenced ``token`` with the ``key`` and ``owner`` of the referencing row.
    """
    parent_names = {spec.name for spec in specs}
    child_dfs = {}
    for child in ALL_TABLES:
        blocking_fks = (
            fk
            for fk in child.foreign_keys
            if fk.parent in parent_names and not fk.cascade
        )
        if slots := [_slot_sql(fk.parent, [fk.name]) for fk in blocking_fks]:
            child_dfs[child] = dataset[child.name].selectExpr(
                _rows(slots), f"'{child.name}' AS table_name", "*"
            )
    if not child_dfs:
        return tokens.selectExpr("token", "token AS key", "token AS owner").limit(0)
    references = _slots_to_tokens(
        _filter_by_tokens(child_dfs.values(), tokens).distinct()
    )
    return references.selectExpr(
        "token",
        f"{case_by_table_sql(child_dfs, key_token)} AS key",
        f"{case_by_table_sql(child_dfs, owner_token)} AS owner",
    )


def count_stored_references(dataset: Dataset, tokens: DataFrame) -> DataFrame:
    """Return the ``count`` of stored references that block deleting each requested ``token``.

    Counts include duplicates and are aggregated map-side, so no referencing row is shuffled.
    """
    references = []
    for child in ALL_TABLES:
        if blocking_slots := [
            _slot_sql(fk.parent, [fk.name])
            for fk in child.foreign_keys
            if not fk.cascade
        ]:
            references.append(dataset[child.name].selectExpr(_rows(blocking_slots)))
    slots = _tokens_to_slots(tokens)
    return _slots_to_tokens(
        bloom_prefilter(union_all(references), slots)
        .groupBy(*_SLOT_COLUMNS)
        .count()
        .join(slots, _SLOT_COLUMNS, "semi")
    )


def _slot_sql(kind: str, values: Sequence[str] = ()) -> str:
    """Return SQL for the slot of a key or unique value. ``values`` defaults to the row's own columns."""
    columns = _COLUMNS_BY_TOKEN_KIND[kind]
    column_values = zip(columns, values or [column.name for column in columns])
    fields = _SLOT_FIELD_DEFAULTS | {
        column.type: f"CAST({value} AS {column.type})"
        for column, value in column_values
    }
    fields_sql = ", ".join(f"{value} AS {name}_value" for name, value in fields.items())
    return f"struct({list(_COLUMNS_BY_TOKEN_KIND).index(kind)} AS kind, {fields_sql})"


def _explode_slots_sql(spec: TableSpec) -> str:
    """Return SQL that explodes a row into one slot for its key and one for each unique value."""
    return _rows(
        [
            _slot_sql(spec.name),
            *(
                _slot_sql(f"{spec.name}.{column.name}")
                for column in spec.unique_columns
            ),
        ]
    )


def _rows(slots: Sequence[str]) -> str:
    return f"inline(array({', '.join(slots)}))"


def _filter_by_tokens(tables: Iterable[DataFrame], tokens: DataFrame) -> DataFrame:
    """Semi-join the tables to ``tokens``. They are scanned, but a Bloom prefilter keeps the shuffle small."""
    df = union_all(tables)
    slots = _tokens_to_slots(tokens)
    return lookup_join(
        bloom_prefilter(df, slots), slots, _SLOT_COLUMNS, "semi", keys_from=df
    )


def _tokens_to_slots(tokens: DataFrame) -> DataFrame:
    parts = ["split_part(rest, '/', 1)", "split_part(rest, '/', 2)"]
    cases = " ".join(
        f"WHEN '{kind}' THEN {_slot_sql(kind, parts if len(columns) > 1 else ['rest'])}"
        for kind, columns in _COLUMNS_BY_TOKEN_KIND.items()
    )
    return (
        tokens.select("token")
        .dropna()
        .distinct()
        .selectExpr("token", "substr(token, instr(token, '/') + 1) AS rest")
        .selectExpr(f"inline(array(CASE substring_index(token, '/', 1) {cases} END))")
    )


def _slots_to_tokens(df: DataFrame) -> DataFrame:
    """Replace the slot columns with the corresponding ``token``."""
    cases = " ".join(
        f"WHEN {index} THEN concat_ws('/', '{kind}', {', '.join(f'{column.type}_value' for column in columns)})"
        for index, (kind, columns) in enumerate(_COLUMNS_BY_TOKEN_KIND.items())
    )
    return df.withColumn("token", expr(f"CASE kind {cases} END")).drop(*_SLOT_COLUMNS)
