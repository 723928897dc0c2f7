"""Three-way merge of two independently modified versions of a keyed table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from swellhouse.operators.frames import with_columns


def three_way_merge(
    base_df: DataFrame,
    edited_df: DataFrame,
    stored_df: DataFrame,
    key_cols: Sequence[str],
) -> DataFrame:
    """Return each key's `base`, `edited`, `stored` and `merged` rows as structs, with merge conflicts in `clashes`.

    A struct is null if the key is missing from its table. Inserts, deletes and updates made by only one side
    are applied column by column, including nulls. A column conflicts if both sides set it to different values,
    or if one side updated it and the other deleted the row. Each conflict lists both values as strings.
    """
    columns = base_df.columns

    def pack_as_struct(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key_cols, struct(*columns).alias(name))

    def build_merge_expr(field_suffix: str = "") -> str:
        return f"IF(edited{field_suffix} <=> base{field_suffix}, stored{field_suffix}, edited{field_suffix})"

    def build_conflict_expr(column: str) -> str:
        change_conditions = (
            f"({side} IS NULL OR NOT {side}.{column} <=> base.{column})"
            for side in ("edited", "stored")
        )
        return f"""IF(disputed AND (base IS NULL OR {" AND ".join(change_conditions)})
                AND (edited IS NULL OR stored IS NULL OR NOT edited.{column} <=> stored.{column}),
            struct('{column}' AS column_name, string(edited.{column}) AS edited_value,
                string(stored.{column}) AS stored_value), NULL)"""

    joined_df = pack_as_struct(base_df, "base")
    for df, name in ((edited_df, "edited"), (stored_df, "stored")):
        joined_df = joined_df.join(pack_as_struct(df, name), list(key_cols), "full")
    merged_fields = ", ".join(
        f"{build_merge_expr(f'.{column}')} AS {column}" for column in columns
    )
    return with_columns(
        with_columns(
            joined_df,
            disputed="NOT (edited <=> base OR stored <=> base OR edited <=> stored)",
        ),
        merged=f"IF(edited IS NULL OR stored IS NULL, {build_merge_expr()}, struct({merged_fields}))",
        clashes=f"array_compact(array({', '.join(map(build_conflict_expr, columns))}))",
    ).drop("disputed")
