"""Catalog jobs: ingest uploads as entries, register, de-duplicate, describe,
embed and search.

Jobs that change the catalog keep it as a versioned Parquet table at `root`. It begins as
a copy of the given catalog and later runs go on with it; without a `root` each run has
its own. Input tables stay untouched.
"""

from __future__ import annotations

import hashlib
import math
from datetime import datetime

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import analysed_fields, as_double, is_numeric
from ..operators import catalog as cat
from ..operators import embed, profile, semantic, textsearch, vectors
from ..operators import upload_profile as up
from ..session import materialize, new_job_dir, state_root, table_path
from ..sources import uploads as U
from ..sources import versioned
from ..sources.versioned import _fs
from ..sources.tables import read_table
from .roster import EXCLUDE, roster

REGISTER_CUTOFF = datetime(2026, 1, 1)


def _catalog(spark, tables_dir):
    return read_table(spark, tables_dir, "catalog")


def _stored_catalog(spark: SparkSession, tables_dir: str, name: str, root: str | None) -> str:
    """Where the catalog is kept, begun as a copy of the given one if nothing is there yet."""
    root = root or f"{new_job_dir(spark, name)}/catalog"
    if versioned.current_path(spark, root) is None:
        versioned.write_version(_catalog(spark, tables_dir), root)
    return root


# ---- register / dedupe / recent -----------------------------------------------------------


def catalog_register(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries stored from 2026 on form the batch; earlier ones are the store."""
    c = _catalog(spark, tables_dir)
    root = f"{new_job_dir(spark, 'catalog_register')}/catalog"
    versioned.write_version(c.where(F.col("created_at") < F.lit(REGISTER_CUTOFF)), root)
    return register_into(spark, root, c.where(F.col("created_at") >= F.lit(REGISTER_CUTOFF)))


def register_into(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Append the batch's new entries to the store at `root`; returns what was inserted.
    Rerunning with the same batch inserts nothing (the anti-join sees the first run)."""
    store = versioned.read_current(spark, root)
    # computed once before the append, so the result does not see its own insert
    fresh = materialize(cat.register(store, batch))
    versioned.append(fresh, root)
    return fresh.select("entry_id", "file_hash", "filename", "description", "created_at")


def catalog_dedupe(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Rewrite the catalog with one entry per file_hash as a new version (one commit)."""
    root = _stored_catalog(spark, tables_dir, "catalog_dedupe", root)
    kept = materialize(cat.dedupe(versioned.read_current(spark, root)))
    versioned.write_version(kept.drop("n_copies"), root)
    return kept


def catalog_recent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cat.recent(_catalog(spark, tables_dir), 20)


# ---- description and embeddings -----------------------------------------------------------


def describe_table(df: DataFrame, name: str, exclude=()) -> DataFrame:
    """The catalog description of one table from its shape, roles and statistics."""
    fields = analysed_fields(df, exclude)
    stats = profile.column_stats(df, fields)
    roles = profile.column_roles(df, exclude, stats)
    num = [f for f in fields if is_numeric(f.dataType)]
    if num:
        nstats = df.agg(F.array(*[F.struct(
            F.lit(f.name).alias("column"), F.min(as_double(f.name, f.dataType)).alias("vmin"),
            F.max(as_double(f.name, f.dataType)).alias("vmax"), F.avg(as_double(f.name, f.dataType)).alias("vmean"))
            for f in num]).alias("a")).select(F.inline("a"))
    else:
        nstats = df.sparkSession.createDataFrame([], "column string, vmin double, vmax double, vmean double")
    parts = stats.join(roles.select("column", "role"), "column").join(nstats, "column", "left").select(
        "position", "n_rows",
        cat.column_part(F.col("column"), F.col("role"), F.col("vmin"), F.col("vmax"), F.col("vmean"), F.col("distinct_count")).alias("text"))
    desc = parts.agg(F.collect_list(F.struct("position", "text")).alias("p"), F.max("n_rows").alias("n"))
    return desc.select(F.lit(name).alias("name"),
                       cat.describe(F.lit(name), F.coalesce("n", F.lit(0)), F.col("p")).alias("description"))


def dataset_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    return describe_table(roster(spark, tables_dir), "roster.csv", EXCLUDE)


def embed_text(spark: SparkSession, tables_dir: str, model: semantic.Model | None = None) -> DataFrame:
    """A vector for every catalog description, from `model` or, without one, from hashed words."""
    rows = _catalog(spark, tables_dir)
    return embed.model_embedding(rows, "entry_id", "description", model) if model else embed.hashed_embedding(rows, "entry_id", "description")


def catalog_reembed(spark: SparkSession, tables_dir: str, root: str | None = None, model: semantic.Model | None = None) -> DataFrame:
    """Embed descriptions of entries whose vector is missing or all zeros; merge them back
    as a new catalog version. Returns the whole catalog with a `reembedded` flag.

    Pass the `model` that made the other vectors; without one they are hashed words.
    """
    root = _stored_catalog(spark, tables_dir, "catalog_reembed", root)
    cur = versioned.read_current(spark, root)
    zero = F.aggregate(F.coalesce("embedding", F.array().cast("array<float>")), F.lit(True),
                       lambda acc, x: acc & (x == 0))
    need = cur.where(F.col("embedding").isNull() | zero)
    fresh = embed.model_embedding(need, "entry_id", "description", model) if model \
        else embed.hashed_embedding(need, "entry_id", "description")
    fresh = fresh.withColumnRenamed("embedding", "_new")
    merged = materialize(cur.join(fresh, "entry_id", "left").select(
        *[F.coalesce("_new", "embedding").alias("embedding") if c_ == "embedding" else F.col(c_) for c_ in cur.columns],
        F.col("_new").isNotNull().alias("reembedded")))
    versioned.write_version(merged.drop("reembedded"), root)
    return merged


# ---- search -------------------------------------------------------------------------------


def _searches(spark, tables_dir):
    return read_table(spark, tables_dir, "search_log")


def catalog_text_index(spark: SparkSession, catalog: DataFrame, layout_key: str | None = None) -> textsearch.TextIndex:
    """The catalog's n-gram index; with a `layout_key` it is kept in the shared state
    folder and reused by later searches of the same catalog version."""
    if not layout_key:
        return textsearch.text_index(catalog)
    root = f"{state_root(spark)}/text_blocks/{hashlib.sha1(layout_key.encode()).hexdigest()[:16]}"
    if versioned.current_path(spark, f"{root}/grams") is None:
        made = textsearch.text_index(catalog)
        versioned.write_version(made.entries, f"{root}/entries", "block")
        versioned.write_version(made.postings, f"{root}/postings", "block")
        versioned.write_version(_postings(spark, root).groupBy("gram").agg(F.count("*").alias("n_entries")), f"{root}/grams")
    shape = catalog.select("entry_id", "created_at", "description", "filename", F.lit(0).alias("block")).schema
    return textsearch.TextIndex(versioned.read_current(spark, f"{root}/entries", shape), _postings(spark, root),
                                versioned.read_current(spark, f"{root}/grams"))


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return versioned.read_current(spark, f"{root}/postings", "entry_id string, gram string, block int")


def text_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _catalog(spark, tables_dir)
    index = catalog_text_index(spark, c, _layout_key(spark, tables_dir))
    res = textsearch.text_search(_searches(spark, tables_dir), c, index=index)
    return res.select("search_id", "rank", "entry_id", F.date_format("created_at", "yyyy-MM-dd HH:mm").alias("created"))


def catalog_cells(spark: SparkSession, catalog: DataFrame, n_cells: int | None = None,
                  layout_key: str | None = None):
    """The vector layout of a catalog: (assigned entries, centroids, cell radii).

    With a `layout_key` (identifying the catalog's stored version), the layout
    is kept as tables in the shared state folder and reused by later searches,
    like an index: built once per catalog version.
    """
    if layout_key:
        root = f"{state_root(spark)}/vector_layouts/{hashlib.sha1(layout_key.encode()).hexdigest()[:16]}"
        if versioned.current_path(spark, root) is not None and versioned.current_path(spark, f"{root}_centroids"):
            assigned = versioned.read_current(spark, root)
            meta = versioned.read_current(spark, f"{root}_centroids").orderBy("cell").collect()
            return assigned, np.array([r["centroid"] for r in meta]), [r["radius"] for r in meta]
    units = vectors.unit_vectors(catalog, "entry_id", "embedding").cache()
    assigned, centers = vectors.cosine_cells(units, n_cells)
    assigned = materialize(assigned.select("entry_id", "cell", "sim", "u"))
    radius = vectors.cell_radii(assigned, len(centers))
    if layout_key:
        versioned.write_version(spark.createDataFrame(
            [(i, [float(x) for x in row], float(radius[i])) for i, row in enumerate(centers)],
            "cell int, centroid array<double>, radius double"), f"{root}_centroids")
        versioned.write_version(assigned, root)
    return assigned, centers, radius


def _layout_key(spark: SparkSession, tables_dir: str) -> str:
    """Identity of the stored catalog: a digest of all its files' paths, lengths and times."""
    fs, path, _ = _fs(spark, table_path(tables_dir, "catalog"))
    files, found = fs.listFiles(path, True), []
    while files.hasNext():
        file = files.next()
        found.append(f"{file.getPath().toString()}|{file.getLen()}|{file.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()


def _query_units(searches: DataFrame) -> DataFrame:
    q = vectors.unit_vectors(searches.withColumn("k", F.coalesce("k", F.lit(10))), "search_id", "query_vec")
    return q.withColumnRenamed("u", "qu").join(searches.select("search_id", F.coalesce("k", F.lit(10)).alias("k")),
                                               "search_id")


def _vector_results(spark, tables_dir, exact: bool, probes: int = 3):
    assigned, centers, radius = catalog_cells(spark, _catalog(spark, tables_dir),
                                              layout_key=_layout_key(spark, tables_dir))
    q = _query_units(_searches(spark, tables_dir))
    res = vectors.search(q, assigned, centers, radius, probes=probes, exact=exact)
    return res.select("search_id", F.col("rank").cast("int").alias("rank"), "entry_id",
                      F.bround("similarity", 3).alias("similarity"))


def vector_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vector_results(spark, tables_dir, exact=True)


def vector_search_partitioned(spark: SparkSession, tables_dir: str, target_recall: float = 0.98,
                              sample_searches: int = 200) -> DataFrame:
    """Approximate top-k reading only each search's nearest cells.

    The probe count is the fewest cells that reach `target_recall` against the
    exact search on a sample of searches (all of them when there are few); each
    search also probes enough cells to hold k entries. The catalog laid out by
    cell, the centroids and the measured recall are written under the job folder.
    """
    c = _catalog(spark, tables_dir)
    assigned, centers, radius = catalog_cells(spark, c, layout_key=_layout_key(spark, tables_dir))
    sizes = vectors.cell_sizes(assigned, len(centers))
    q = _query_units(_searches(spark, tables_dir)).cache()
    sample = q.orderBy(F.xxhash64("search_id"), "search_id").limit(sample_searches).cache()
    probes, recall = vectors.probes_for_recall(sample, assigned, centers, radius, target_recall)
    out_dir = new_job_dir(spark, "vector_search_partitioned")
    write_cells(assigned, centers, c, out_dir)
    spark.createDataFrame([(probes, len(centers), float(recall), min(sample.count(), sample_searches))],
                          "probes int, cells int, sample_recall double, sample_searches bigint") \
        .write.mode("errorifexists").parquet(f"{out_dir}/recall")
    approx = vectors.search(q, assigned, centers, radius, probes=probes, exact=False, sizes=sizes)
    return approx.select("search_id", F.col("rank").cast("int").alias("rank"), "entry_id",
                         F.bround("similarity", 3).alias("similarity"))


def write_cells(assigned: DataFrame, centers, catalog: DataFrame, out_dir: str) -> None:
    """Centroids as a table, and the catalog partitioned by cell (cells numbered from 1)."""
    spark = assigned.sparkSession
    spark.createDataFrame([(i + 1, [float(x) for x in row]) for i, row in enumerate(centers)],
                          "cell int, centroid array<double>").write.mode("errorifexists").parquet(f"{out_dir}/centroids")
    catalog.join(assigned.select("entry_id", (F.col("cell") + 1).alias("cell")), "entry_id") \
        .write.mode("errorifexists").partitionBy("cell").parquet(f"{out_dir}/catalog_by_cell")


def vector_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = _catalog(spark, tables_dir)
    assigned, centers, _ = catalog_cells(spark, c)
    write_cells(assigned, centers, c, new_job_dir(spark, "vector_cells"))
    return assigned.select("entry_id", (F.col("cell") + 1).cast("int").alias("cell"))


def refresh_layout(units: DataFrame, root: str) -> DataFrame:
    """entry_id, old_cell, new_cell and moved after laying out `units` (entry_id, u) anew from the layout stored at `root`.

    The successor of an old cell is the new cell that holds most of its entries (on a tie, the
    smallest number); an entry has moved if it is elsewhere. Entries that the stored layout
    lacks have no old cell and null for moved; without any the layout stays as it is. Cells and
    centroids are replaced together, as one new version of one table, and `root`_moves
    gets a row with the numbers of entries, new entries and moved ones.
    """
    spark = units.sparkSession
    shape = "entry_id string, cell int, centroid array<double>"
    stored = versioned.read_current(spark, root) if versioned.current_path(spark, root) else spark.createDataFrame([], shape)
    old = stored.where("entry_id is not null").select("entry_id", F.col("cell").alias("old_cell"))
    if units.join(old, "entry_id", "left_anti").isEmpty():
        new = old.select("entry_id", F.col("old_cell").alias("new_cell"))
    else:
        start = np.array([row["centroid"] for row in stored.where("entry_id is null").orderBy("cell").collect()])
        assigned, centers = vectors.cosine_cells(units, start=start)
        centroids = spark.createDataFrame([(None, i + 1, [float(x) for x in row]) for i, row in enumerate(centers)], shape)
        cells = assigned.select("entry_id", (F.col("cell") + 1).cast("int").alias("cell"), F.lit(None).cast("array<double>").alias("centroid"))
        new = spark.read.parquet(versioned.write_version(cells.unionByName(centroids), root)) \
            .where("entry_id is not null").select("entry_id", F.col("cell").alias("new_cell"))
    both = new.join(old, "entry_id", "left")
    company = both.where("old_cell is not null").groupBy("old_cell", "new_cell").agg(F.count(F.lit(1)).alias("n"))
    successor = company.groupBy("old_cell").agg(F.max_by("new_cell", F.struct("n", -F.col("new_cell"))).alias("successor"))
    found = materialize(both.join(successor, "old_cell", "left").select("entry_id", "old_cell", "new_cell", (F.col("new_cell") != F.col("successor")).alias("moved")))
    versioned.append(found.agg(F.count(F.lit(1)).alias("entries"), F.count_if(F.col("old_cell").isNull()).alias("new_entries"),
                               F.count_if("moved").alias("moved")), f"{root}_moves")
    return found


def vector_layout_refresh(spark: SparkSession, tables_dir: str, since: str = "2026-01-01", root: str | None = None) -> DataFrame:
    """Lay out the catalog's vectors after new registrations, from the layout stored at `root`.

    Where none is stored, that of the entries created before `since` is made first.
    """
    root = root or new_job_dir(spark, "vector-layout")
    units = vectors.unit_vectors(_catalog(spark, tables_dir), "entry_id", "embedding")
    if versioned.current_path(spark, root) is None:
        earlier = _catalog(spark, tables_dir).where(F.col("created_at") < F.lit(since).cast("timestamp_ntz")).select("entry_id")
        refresh_layout(units.join(earlier, "entry_id", "left_semi"), root)
    return refresh_layout(units, root)


def search_batch(searches: DataFrame, catalog: DataFrame, default_k: int = 10,
                 layout_key: str | None = None) -> DataFrame:
    """Vector ranking for searches with a usable vector, text matching for the rest."""
    assigned, centers, radius = catalog_cells(searches.sparkSession, catalog, layout_key=layout_key)
    q = _query_units(searches)
    vec = vectors.search(q, assigned, centers, radius, probes=3, exact=True).select(
        "search_id", F.col("rank").cast("int").alias("rank"), "entry_id", F.lit("vector").alias("mode"),
        F.bround("similarity", 3).alias("similarity"))
    text_q = searches.join(q.select("search_id"), "search_id", "left_anti")
    index = catalog_text_index(searches.sparkSession, catalog, layout_key)
    txt = textsearch.text_search(text_q, catalog, default_k, index=index).select(
        "search_id", "rank", "entry_id", F.lit("text").alias("mode"), F.lit(None).cast("double").alias("similarity"))
    return vec.unionByName(txt)


def catalog_search_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_batch(_searches(spark, tables_dir), _catalog(spark, tables_dir),
                        layout_key=_layout_key(spark, tables_dir))


def catalog_semantic_search(spark: SparkSession, tables_dir: str, model: semantic.Model = semantic.word_parts_model) -> DataFrame:
    """Entries whose descriptions are nearest in meaning to each logged search, under the caller's model."""
    return semantic.semantic_search(_searches(spark, tables_dir), _catalog(spark, tables_dir), model)


# ---- ingest uploads into the catalog ------------------------------------------------------


def upload_entries(uploads: DataFrame, created_at=None, model: semantic.Model | None = None) -> tuple[DataFrame, DataFrame]:
    """Catalog entries for accepted, parseable uploads (one per fingerprint, smallest
    file_id), and the accepted uploads that could not be parsed (no header)."""
    screened, recs, heads = U.parsed_uploads(uploads)
    # parsing is the expensive step and several analyses read its result
    recs = materialize(recs)
    heads = U.headers(recs)
    cells = materialize(U.cells(recs, heads))  # read by three aggregations of the profile
    prof = materialize(up.file_profiles(cells, heads))  # one row per file column, read twice
    fps = up.fingerprints_from_profiles(prof, heads)
    col_info = prof.groupBy("file_id").agg(F.array_sort(F.collect_list(F.struct(
        "position", F.col("header").alias("name"), F.col("type").alias("dtype"), F.col("role").alias("col_type"),
        F.col("nunique"), F.col("null_pct"), F.col("sample"),
        cat.column_part(F.col("header"), F.col("role"), F.col("vmin"), F.col("vmax"), F.col("vmean"),
                        F.col("nunique")).alias("part"),
        F.struct(F.col("vmin").alias("min"), F.col("vmax").alias("max"), F.col("vmean").alias("mean"),
                 F.col("nunique").alias("unique")).alias("stats")))).alias("cols"))
    names = screened.where("accepted").select("file_id", F.substring(U.base_name(F.col("filename")), 1,
                                                                       cat.MAX_FILENAME).alias("filename"))
    # All of these grow with the uploads, so none is sent to every task through the driver.
    base = heads.join(names.hint("merge"), "file_id").join(fps.hint("merge"), "file_id").where(F.col("file_id") == F.col("same_as")) \
        .join(col_info.hint("merge"), "file_id", "left")
    parts = F.transform("cols", lambda s: F.struct(s["position"].alias("position"), s["part"].alias("text")))
    entries = base.select(
        "file_id", "filename", "file_hash",
        F.col("n_rows").alias("row_count"), F.col("n_columns").alias("col_count"),
        F.to_json(F.transform("cols", lambda s: s.dropFields("position", "part", "stats"))).alias("columns_json"),
        F.to_json(F.transform("cols", lambda s: F.struct(s["name"].alias("name"),
                                                         s["stats"].alias("stats")))).alias("stats_json"),
        cat.describe(F.col("filename"), F.col("n_rows"), parts).alias("description"),
    )
    entries = entries.withColumn("entry_id", F.substring("file_hash", 1, 32)) \
        .withColumn("created_at", F.lit(created_at).cast("timestamp_ntz") if created_at is not None
                    else F.localtimestamp())
    text = F.col("description")
    entries = entries.withColumn("embedding", embed.model_vector(text, model) if model else embed.hashed_vector(text))
    unparsed = screened.where("accepted").join(heads.select("file_id"), "file_id", "left_anti") \
        .select("file_id", "filename")
    return entries, unparsed


def catalog_ingest(spark: SparkSession, tables_dir: str, created_at=None, root: str | None = None, model: semantic.Model | None = None) -> DataFrame:
    """Profile, fingerprint and describe accepted uploads; append new fingerprints to the catalog.

    A rerun on the same `root` adds no entry twice. Uploads without a header are listed
    beside the catalog, in `<root>_unparsed`. Pass the `model` that made the vectors of the
    stored entries, so that new ones can be compared with them; without one they are hashed words.
    """
    root = _stored_catalog(spark, tables_dir, "catalog_ingest", root)
    entries, unparsed = upload_entries(read_table(spark, tables_dir, "upload_files"), created_at, model)
    versioned.write_version(unparsed, f"{root}_unparsed")
    store = versioned.read_current(spark, root)
    fresh = materialize(entries.join(store.select("file_hash").distinct(), "file_hash", "left_anti"))
    versioned.append(fresh.select(*store.columns), root)
    return fresh.select("file_id", "filename", "file_hash", "row_count", "col_count", "description")
