"""Integer encoding of category labels, fitted on training data and able to handle unseen labels."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, lit, posexplode, when

from lendlens.functions import sql
from lendlens.functions.text import MISSING_LABEL, to_category_label
from lendlens.operators.ordering import with_running_totals, with_slice
from lendlens.operators.reshape import POSITION, unpivot_labels, name_at_position
from lendlens.sources.schemas import SCHEMAS
from lendlens.sources.storage import materialize_as_parquet
from lendlens.sources.tables import create_local_df

# Vocabularies up to this size are inlined as literals in the query plan; larger ones are joined as a lookup table.
MAX_INLINE_LABELS = 256


def count_labels(
    df: DataFrame, features: Sequence[str], count_col: str = "row_count"
) -> DataFrame:
    """Count rows per feature and label. `df` may be a streaming DataFrame."""
    return (
        unpivot_labels(df, features)
        .groupBy("feature", "label")
        .agg(count("*").alias(count_col))
    )


def assign_label_codes(label_counts: DataFrame) -> DataFrame:
    """Add `code`, each label's zero-based index within its feature, ordered by Unicode code point."""
    bucketed_df = with_slice(label_counts, "feature", "label").withColumn(
        "labels", lit(1)
    )
    code = (col("labels_so_far") - 1).cast("int").alias("code")
    return with_running_totals(bucketed_df, "feature", "label", ["labels"]).select(
        "feature", "label", code, "row_count"
    )


@dataclass(frozen=True)
class CategoryCodes:
    """Known labels per feature: small vocabularies as lists, large ones in a (feature, label, code) lookup table."""

    vocabularies: Mapping[str, Sequence[str]] = field(default_factory=dict)
    long_sizes: Mapping[str, int] = field(default_factory=dict)
    long_table: DataFrame | None = None

    @classmethod
    def learn(
        cls, df: DataFrame, features: Sequence[str], max_inline: int = MAX_INLINE_LABELS
    ) -> "CategoryCodes":
        """Fit codes in alphabetical order. Only small vocabularies are kept on the driver."""
        if not features:
            return cls()
        label_counts = count_labels(df, features)
        label_rows = label_counts.limit(max_inline * len(features) + 1).collect()
        vocabularies = {
            name: sorted(row.label for row in label_rows if row.feature == name)
            for name in features
        }
        if all(len(labels) <= max_inline for labels in vocabularies.values()):
            return cls(vocabularies)

        lookup_df = materialize_as_parquet(
            assign_label_codes(label_counts).drop("row_count"), "codes"
        )
        sizes = dict(lookup_df.groupBy("feature").count().collect())
        is_high_cardinality = col("feature").isin(
            [name for name in features if sizes[name] > max_inline]
        )
        label_rows = lookup_df.filter(~is_high_cardinality).collect()
        inline_vocabs = {
            name: sorted(row.label for row in label_rows if row.feature == name)
            for name in features
        }
        return cls(inline_vocabs).with_long(lookup_df.filter(is_high_cardinality))

    def with_long(self, lookup_df: DataFrame) -> "CategoryCodes":
        """Return a copy that uses the (feature, label, code) lookup table for the features it contains."""
        sizes = dict(lookup_df.groupBy("feature").count().collect())
        inline_vocabs = {
            name: labels
            for name, labels in self.vocabularies.items()
            if name not in sizes
        }
        return CategoryCodes(inline_vocabs, sizes, lookup_df)

    def only(self, features: Sequence[str]) -> "CategoryCodes":
        """Return a copy restricted to the given features."""
        inline_vocabs = {
            name: labels
            for name, labels in self.vocabularies.items()
            if name in features
        }
        sizes = {
            name: size for name, size in self.long_sizes.items() if name in features
        }
        return CategoryCodes(
            inline_vocabs,
            sizes,
            self.long_table.filter(col("feature").isin(*sizes)) if sizes else None,
        )

    @property
    def sizes(self) -> dict[str, int]:
        """The vocabulary size per feature, which is also the code for unseen labels."""
        return {name: len(labels) for name, labels in self.vocabularies.items()} | dict(
            self.long_sizes
        )

    def long_labels_table(self, spark: SparkSession) -> DataFrame:
        """Return the lookup table for high-cardinality features, which is usually empty."""
        return (
            create_local_df(spark, [], SCHEMAS["model_labels"])
            if self.long_table is None
            else self.long_table
        )

    def lookups(self, df: DataFrame) -> tuple[DataFrame, dict[str, str]]:
        """Return `df` joined to any large vocabularies, and a SQL encoding expression for each feature in `df`."""
        input_cols, code_exprs = set(df.columns), {}
        for name, labels in self.vocabularies.items():
            label = f"if({sql.name(name)} <> '', {sql.name(name)}, '{MISSING_LABEL}')"
            # array_position returns 0 for unseen labels, which pmod wraps around to len(labels).
            code_exprs[name] = (
                f"int(pmod(array_position({sql.texts(labels)}, {label}) - 1, {len(labels) + 1}))"
            )
        for idx, (name, size) in enumerate(self.long_sizes.items()):
            if name in input_cols:
                label, code = f"_label_{idx}", f"_code_{idx}"
                lookup_df = (
                    self.long_table.filter(col("feature") == name)
                    .select("label", "code")
                    .toDF(label, code)
                )
                df = df.join(
                    lookup_df, to_category_label(sql.name(name)) == col(label), "left"
                )
                code_exprs[name] = f"coalesce({code}, {size})"
        return df, {
            name: code for name, code in code_exprs.items() if name in input_cols
        }


def encode_labels(df: DataFrame, codes: CategoryCodes, *keep: str) -> DataFrame:
    """Unpivot categorical features into rows with their label and code. Unseen labels get `ordinal_code` -1."""
    joined_df, code_exprs = codes.lookups(df)
    entries_expr = sql.array_expr(
        f"struct({sql.name(name)} AS text, {code} AS code, {codes.sizes[name]} AS known)"
        for name, code in code_exprs.items()
    )
    code = col("entry.code")
    is_unseen = col("entry.code") == col("entry.known")
    return joined_df.select(
        *keep, posexplode(expr(entries_expr)).alias(POSITION, "entry")
    ).select(
        *keep,
        name_at_position(list(code_exprs)).alias("feature"),
        to_category_label("entry.text").alias("label"),
        code,
        when(is_unseen, -1).otherwise(code).alias("ordinal_code"),
        is_unseen.alias("unseen"),
    )
