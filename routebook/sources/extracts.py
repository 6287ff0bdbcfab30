"""Access source extracts by name, regardless of where they are stored."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import cache, cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from routebook.codes import SKU_LEVEL
from routebook.functions.clock import timestamp_ntz_literal
from routebook.operators.documents import prefilter_by_headers
from routebook.operators.sizing import broadcast_if_small, estimate_input_bytes
from routebook.parallel import run_in_parallel
from routebook.session import configure_shuffle_partitions, force_skew_join_optimization
from routebook.sources.schemas import DAILY_EXTRACTS, SCHEMAS

Reader = Callable[[str], DataFrame]


class SourceSchemaError(ValueError):
    """Raised when an extract is missing a declared column or has a column of the wrong type."""


class Sources:
    """Source extracts as DataFrames, with the filters that most jobs share."""

    def __init__(
        self,
        spark: SparkSession,
        read: Reader,
        inspect: Reader | None = None,
        masters: Reader | None = None,
    ) -> None:
        """``read`` loads an extract by name; ``inspect`` loads it with its stored schema.

        ``masters`` loads a published master table, for fact jobs that look up labels in one.
        """
        self.spark = spark
        self.table = cache(read)
        self.masters = masters
        self._inspect = inspect or read

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Read extracts from ``<folder>/<name>.parquet``, each a file or a folder of files."""
        return cls(
            spark,
            read=lambda name: spark.read.schema(SCHEMAS[name]).parquet(
                f"{folder}/{name}.parquet"
            ),
            inspect=lambda name: spark.read.parquet(f"{folder}/{name}.parquet"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, namespace: str) -> Sources:
        """Read extracts from tables or views in ``[catalog.]schema``."""
        return cls(spark, lambda name: spark.table(f"{namespace}.{name}"))

    def replacing(self, **overrides: DataFrame) -> Sources:
        """Return a copy with the named extracts overridden by the given DataFrames."""
        return self._reading(lambda name: overrides.get(name) or self.table(name))

    def with_masters(self, masters: Reader) -> Sources:
        """Return a copy that can also read the published master tables."""
        return Sources(self.spark, self.table, self._inspect, masters)

    def about(self, headers: DataFrame) -> Sources:
        """Return a copy whose ``doc_lines`` is ``lines_of(headers)``, computed on first access."""
        return self._reading(
            lambda name: (
                self.lines_of(headers) if name == "doc_lines" else self.table(name)
            )
        )

    def _reading(self, read: Reader) -> Sources:
        return Sources(self.spark, read, masters=self.masters)

    def prepare_session(self) -> Sources:
        """Force skew join optimization and size shuffle partitions for these extracts.

        This is the only call that permanently changes the session configuration. Values set by
        the user are preserved.
        """
        force_skew_join_optimization(self.spark)
        configure_shuffle_partitions(self.spark, estimate_input_bytes(self.doc_lines))
        return self

    def as_of(self, cutoff: datetime) -> Sources:
        """Return a copy with only the document headers loaded before ``cutoff``."""
        loaded_before_cutoff = col("loaded_at") < timestamp_ntz_literal(cutoff)
        return self.replacing(doc_headers=self.doc_headers.filter(loaded_before_cutoff))

    def check(self, names: Sequence[str] = DAILY_EXTRACTS) -> None:
        """Validate schemas, raising one error for all missing columns and type mismatches.

        Extra columns are allowed.
        """
        errors = []
        extracts = run_in_parallel(
            self.spark, [partial(self._inspect, name) for name in names]
        )
        for name, extract in zip(names, extracts, strict=True):
            dtypes = dict(extract.dtypes)
            for field in StructType.fromDDL(SCHEMAS[name]):
                expected = field.dataType.simpleString()
                actual = dtypes.get(field.name, "missing")
                if actual != expected:
                    errors.append(
                        f"{name}.{field.name} is {actual}, expected {expected}"
                    )
        if errors:
            raise SourceSchemaError("; ".join(errors))

    # Code lists and sales centers do not grow with business volume, and every fact table is heavily
    # skewed on their keys. Broadcast them as long as their files are actually small.

    @cached_property
    def list_values(self) -> DataFrame:
        return broadcast_if_small(self.table("list_values"))

    @cached_property
    def sales_centers(self) -> DataFrame:
        return broadcast_if_small(self.table("sales_centers"))

    @property
    def routes(self) -> DataFrame:
        return self.table("routes")

    @property
    def app_users(self) -> DataFrame:
        return self.table("app_users")

    @property
    def retailers(self) -> DataFrame:
        return self.table("retailers")

    @property
    def products(self) -> DataFrame:
        return self.table("products")

    @property
    def doc_headers(self) -> DataFrame:
        return self.table("doc_headers")

    @property
    def doc_lines(self) -> DataFrame:
        return self.table("doc_lines")

    @property
    def channel_changes(self) -> DataFrame:
        return self.table("channel_changes")

    @cached_property
    def skus(self) -> DataFrame:
        """SKU-level products, excluding the higher levels of the product hierarchy."""
        return self.products.filter(col("product_level") == SKU_LEVEL)

    def entries(self, lov_type: str) -> DataFrame:
        """Return one code list for use as a lookup table."""
        return self.list_values.filter(col("lov_type") == lov_type)

    def list_rows(self, lov_type: str) -> DataFrame:
        """Return one code list without a broadcast hint."""
        return self.table("list_values").filter(col("lov_type") == lov_type)

    def terms(self, term_type: str) -> DataFrame:
        """Return product terms of one type: prices, discounts, schemes, taxes or taggings."""
        return self.table("product_terms").filter(col("term_type") == term_type)

    def links(self, map_type: str) -> DataFrame:
        """Return the master data mappings of the given type."""
        return self.table("mappings").filter(col("map_type") == map_type)

    def headers(self, *doc_types: str) -> DataFrame:
        """Return the headers of the given document types."""
        return self.doc_headers.filter(col("doc_type").isin(*doc_types))

    def lines_of(self, headers: DataFrame) -> DataFrame:
        """Prefilter document lines by ``headers``; a few unmatched lines may remain.

        Triggers one small Spark job on ``headers``.
        """
        return prefilter_by_headers(self.doc_lines, headers)

    def logs(self, log_type: str) -> DataFrame:
        """Return log records of one type: user activity or mobile sync requests."""
        return self.table("activity_log").filter(col("log_type") == log_type)
