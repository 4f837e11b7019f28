"""Blocking index of valid companies, their n-gram vocabulary and their TF-IDF vectors, keyed by company id."""

from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from namebridge.functions.cleaning import Cleaning, with_clean_name
from namebridge.operators.readings import Readings
from namebridge.operators.register import valid_companies
from namebridge.operators.search import SearchContext
from namebridge.operators.shards import (
    build_shards,
    estimate_max_index_bytes,
    estimate_max_table_bytes,
)
from namebridge.operators.tfidf import (
    GramSettings,
    fit_vocabulary,
    compute_unit_vectors,
)
from namebridge.plans.joins import Measured, get_broadcast_limit, materialize_with_size
from namebridge.plans.pages import (
    BatchSource,
    broadcast_batch_source,
    parquet_batch_source,
)
from namebridge.plans.parallel import run_concurrently
from namebridge.plans.staging import materialize, new_staging_path, write_and_read
from namebridge.sources.versions import Version, Versions

CANDIDATES = 25
VOCABULARY_PAGE = 1_000_000

# Builds a table and persists it under the given name; a resumable run may return a previously saved table instead.
PersistFn = Callable[[str, Callable[[], DataFrame]], Measured]


def _checkpoint(_name: str, build: Callable[[], DataFrame]) -> Measured:
    return materialize_with_size(build())


def clean_records(records: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Replace ``name`` with ``name_clean`` and materialize the result, since a search reads it more than once."""
    return materialize(with_clean_name(records, cleaning).drop("name"))


@dataclass
class BlockingIndex:
    """Exact nearest-neighbour index over company names, using TF-IDF cosine similarity.

    Attributes:
        companies: ``company_id`` and ``name_clean``, both unique.
        vocabulary: ``gram``, ``df`` and ``idf``.
        stored_vectors: The ``vectors`` table, once it has been persisted.
        shards: The same vectors, persisted in a search-ready layout. A saved index always has both tables.
    """

    companies: Measured
    vocabulary: Measured
    cleaning: Cleaning = Cleaning()
    grams: GramSettings = GramSettings()
    stored_vectors: Measured | None = None
    shards: DataFrame | None = None

    @classmethod
    def fit(
        cls,
        register: DataFrame,
        cleaning: Cleaning = Cleaning(),
        grams: GramSettings = GramSettings(),
        persist: PersistFn = _checkpoint,
    ) -> "BlockingIndex":
        """Index a register of ``company_id`` and ``name``, excluding companies with empty or ambiguous names."""
        companies = persist(
            "companies", lambda: valid_companies(with_clean_name(register, cleaning))
        )
        return cls.of_distinct_names(companies, cleaning, grams, persist)

    @classmethod
    def of_distinct_names(
        cls,
        companies: Measured,
        cleaning: Cleaning = Cleaning(),
        grams: GramSettings = GramSettings(),
        persist: PersistFn = _checkpoint,
        vocabulary: Measured | None = None,
    ) -> "BlockingIndex":
        """Index names that are already cleaned and deduplicated, fitting a vocabulary unless one is provided."""
        vocabulary = vocabulary or persist(
            "vocabulary", lambda: fit_vocabulary(companies, grams)
        )
        return cls(companies, vocabulary, cleaning, grams)

    @classmethod
    def build(
        cls,
        register: DataFrame,
        path: str,
        cleaning: Cleaning = Cleaning(),
        grams: GramSettings = GramSettings(),
    ) -> "BlockingIndex":
        """Fit an index and write it directly to ``path``, atomically replacing the existing tables."""
        with Versions(register.sparkSession, path).publish() as version:
            return cls.build_in(version, register, cleaning, grams)

    @classmethod
    def build_in(
        cls,
        version: Version,
        register: DataFrame,
        cleaning: Cleaning = Cleaning(),
        grams: GramSettings = GramSettings(),
    ) -> "BlockingIndex":
        """Fit an index and write it directly to a version that is being published."""

        def persist(name: str, build: Callable[[], DataFrame]) -> Measured:
            return version.write_table(name, build())

        index = cls.fit(register, cleaning, grams, persist)
        shards, _ = run_concurrently(
            version.spark,
            lambda: persist("shards", index._shards),
            lambda: index.store_vectors(persist),
        )
        index.shards = shards.frame
        index._write_settings(version)
        return index

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "BlockingIndex":
        """Load the latest complete index from ``path``, which may also point to a saved linker."""
        return cls.read_from(Versions(spark, path).current())

    @classmethod
    def load_or_build(cls, register: DataFrame, path: str) -> "BlockingIndex":
        """Load the index from ``path``, or build it if none exists. The register is only read when building."""
        latest_version = Versions(register.sparkSession, path).latest()
        return (
            cls.read_from(latest_version)
            if latest_version
            else cls.build(register, path)
        )

    def write_to(self, version: Version) -> None:
        tables = {
            "companies": self.companies,
            "vocabulary": self.vocabulary,
            "index": self.vectors,
        }
        dfs = {name: table.frame for name, table in tables.items()} | {
            "shards": self._shards()
        }
        run_concurrently(
            version.spark,
            *(partial(version.write_table, name, df) for name, df in dfs.items()),
        )
        self._write_settings(version)

    @classmethod
    def read_from(cls, version: Version) -> "BlockingIndex":
        cleaning_config = version.manifest["cleaning"] | {
            "readings": Readings.read_from(version)
        }
        return cls(
            version.table("companies"),
            version.table("vocabulary"),
            Cleaning(
                **cleaning_config
                | {"legal_forms": tuple(cleaning_config["legal_forms"])}
            ),
            GramSettings(**version.manifest["grams"]),
            version.table("index"),
            version.table("shards").frame,
        )

    def _write_settings(self, version: Version) -> None:
        if self.cleaning.readings:
            self.cleaning.readings.write_to(version)
        version.manifest.update(
            cleaning=asdict(replace(self.cleaning, readings=None)),
            grams=asdict(self.grams),
        )

    @property
    def vectors(self) -> Measured:
        """Company vectors as ``company_id``, ``gram`` and ``weight``. This table is not required for searching."""
        return self.stored_vectors or self.store_vectors()

    def store_vectors(self, persist: PersistFn = _checkpoint) -> Measured:
        self.stored_vectors = persist(
            "index", lambda: self.vectorize(self.companies.frame, "company_id")
        )
        return self.stored_vectors

    def clean(self, records: DataFrame) -> DataFrame:
        """Clean records with the same settings as the indexed companies."""
        return clean_records(records, self.cleaning)

    def vectorize(self, names: DataFrame, key: str) -> DataFrame:
        """Return L2-normalized TF-IDF vectors for cleaned names, using this index's vocabulary."""
        return compute_unit_vectors(names, key, self.vocabulary, self.grams)

    def nearest(
        self,
        records: DataFrame,
        k: int | None = CANDIDATES,
        floor: float = 0.0,
        key: str | None = None,
        named: bool = False,
    ) -> DataFrame:
        """Return the ``k`` most similar companies for each distinct ``name_clean`` in ``records``.

        Similarities are rounded to nine decimals and must be positive and at least ``floor``; ties are broken by
        lowest id. With ``k=None``, all companies that meet the threshold are returned. A higher threshold makes
        the search cheaper. The output columns are ``name_clean``, ``candidate_company_id``, ``candidate_rank`` and
        ``tfidf_similarity``, plus the company's ``g_name_clean`` if ``named`` is set. If the names are already
        distinct, pass ``key`` to identify rows by that column instead.
        """
        if (k is None and floor <= 0) or (k is not None and k < 1):
            raise ValueError(
                "Ask for at least one candidate, or for all above a positive floor."
            )
        names = records if key else records.select("name_clean").distinct()
        return self._search.nearest(names, key or "name_clean", k, float(floor), named)

    def standings(self, pairs: DataFrame, key: str, k: int = CANDIDATES) -> DataFrame:
        """Return the rank ``nearest`` would give each pair's company, at far lower cost than listing all candidates.

        ``pairs`` has a unique ``key``, a ``name_clean``, and the ``company_id`` and ``g_name_clean`` of an indexed
        company (or nulls). Returns one row per pair: the key, the number of ``candidates`` (capped at ``k``), and
        ``company_rank`` and ``company_similarity``, which are null if the company is not a candidate.
        """
        if k < 1:
            raise ValueError("Ask for at least one candidate.")
        return self._search.standings(materialize_with_size(pairs), key, k)

    def similar_pairs(self, floor: float) -> DataFrame:
        """Return all pairs of indexed companies with similarity at least ``floor`` (must be > 0), lower id first."""
        return (
            self.nearest(self.companies.frame, None, floor, key="company_id")
            .where("company_id < candidate_company_id")
            .selectExpr(
                "company_id",
                "candidate_company_id AS other_company_id",
                "tfidf_similarity",
            )
        )

    def _shards(self) -> DataFrame:
        return (
            build_shards(self.companies, self._vocabulary_pages, self.grams)
            if self.shards is None
            else self.shards
        )

    @cached_property
    def _vocabulary_pages(self) -> BatchSource:
        vocabulary_df = self.vocabulary.frame
        spark = self.vocabulary.frame.sparkSession
        if estimate_max_table_bytes(self.vocabulary) < get_broadcast_limit(spark):
            return broadcast_batch_source(vocabulary_df, VOCABULARY_PAGE)
        persisted_df = (
            vocabulary_df
            if vocabulary_df.inputFiles()
            else write_and_read(vocabulary_df, new_staging_path(spark, "search"))
        )
        return parquet_batch_source(persisted_df, VOCABULARY_PAGE)

    @cached_property
    def _search(self) -> SearchContext:
        spark = self.companies.frame.sparkSession
        if estimate_max_index_bytes(
            self.companies, self.vocabulary, self.grams
        ) < get_broadcast_limit(spark):
            return SearchContext(
                self._vocabulary_pages,
                broadcast_batch_source(self._shards(), 1),
                self.grams,
            )
        if self.shards is None:
            self.shards = write_and_read(
                self._shards(), new_staging_path(spark, "search")
            )
        return SearchContext(
            self._vocabulary_pages, parquet_batch_source(self.shards, 1), self.grams
        )
