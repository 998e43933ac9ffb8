"""Document store maintenance jobs. Results go to new tables; the input is never modified."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalsieve.maintenance import extracts, repairs
from vitalsieve.maintenance.merges import DailyStore, HourlyStore
from vitalsieve.operators.ordering import equal_width_bucket
from vitalsieve.schema import KEY_FIELDS, LABELS, MEASURES
from vitalsieve.sources.stores import write_table
from vitalsieve.sources.tables import STORE, read_feed, read_repartitioned, read_store
from vitalsieve.workspace import resolve_output_folder


def store_defect_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count documents per date with missing keys, null values or values in a legacy format.

    Run before and after the repair jobs below to see which are needed and whether they worked.
    """
    return repairs.count_defects(read_store(spark, data_dir))


def compact_store_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a deduplicated copy of the store with one document per wearer and hour.

    Duplicates inflate every total computed from the store. The most recently written document is
    kept unchanged, and ``copies`` is the number of documents that shared its key.
    """
    deduplicated_df = repairs.deduplicate_store(read_store(spark, data_dir))
    return write_table(
        deduplicated_df, f"{resolve_output_folder(spark, output_dir)}/store"
    )


def repair_store_labels(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a copy of the store with imputed and normalized labels.

    Remaining nulls are filled with the wearer's mode, and ``less30`` becomes ``<30`` so that
    cohorts are no longer split. Returns one row per document with a ``changed`` flag.
    """
    repaired_df = repairs.repair_labels(read_store(spark, data_dir))
    written_df = write_table(
        repaired_df, f"{resolve_output_folder(spark, output_dir)}/store"
    )
    return written_df.select("doc_no", *LABELS, "changed")


def reconcile_feed_with_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store against the feed to check that every reading was loaded.

    Returns one row per date, counting the wearer-hours found only in the feed, only in the store
    and in both, plus the duplicates on each side.
    """
    return repairs.reconcile(read_feed(spark, data_dir), read_store(spark, data_dir))


def upsert_keyed_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into a table keyed by wearer and hour.

    Newer values overwrite older ones, but a null never overwrites a value. ``action`` marks each
    row as inserted, updated or kept. The table is initialized from the store only once, and
    rerunning the merge on the same directory is idempotent.
    """
    store = HourlyStore(spark, f"{resolve_output_folder(spark, output_dir)}/store")
    if not store.table.partitions():
        store.load(read_store(spark, data_dir))
    store.upsert(read_feed(spark, data_dir))
    return store.read()


def replace_wearer_days(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Overwrite entire wearer-days with the data that devices re-uploaded.

    Unlike an upsert, this also deletes hours that are absent from the new upload. ``origin``
    records each row's source. The table is initialized from the store only once, and rerunning the
    backfill on the same directory is idempotent.
    """
    store = DailyStore(spark, f"{resolve_output_folder(spark, output_dir)}/store")
    if not store.table.partitions():
        store.load(read_store(spark, data_dir))
    store.backfill(read_feed(spark, data_dir))
    return store.read().select("origin", "row_no", *KEY_FIELDS, *MEASURES)


def export_store_documents(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    instalments: int = 2,
) -> DataFrame:
    """Export the store as strict JSON Lines for tools that cannot read Parquet.

    Documents are appended in ``instalments`` batches, then read back and returned. They match the
    store except for NaN and infinite values, which JSON cannot represent.
    """
    collection = extracts.json_collection(
        f"{resolve_output_folder(spark, output_dir)}/collection"
    )
    documents_df = extracts.to_json_documents(
        read_repartitioned(spark, data_dir, STORE)
    )
    bucket = equal_width_bucket(read_store(spark, data_dir), col("doc_no"), instalments)
    for bucket_id in range(instalments):
        collection.append(documents_df.filter(bucket == bucket_id))
    return collection.read(spark, extracts.DOCUMENT_SCHEMA)


def sample_store_by_cohort(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a weighted 5% stratified sample of the store that includes every cohort.

    The sample is stratified by age and gender and is deterministic for a given ``seed``. Returns
    one row per document with its cohort size, sample size, weight and a ``chosen`` flag.
    """
    store_df = read_store(spark, data_dir)
    flagged_df = extracts.stratified_sample(store_df, seed=seed)
    sample_df = flagged_df.filter("chosen").select(*store_df.columns, "weight")
    write_table(sample_df, f"{resolve_output_folder(spark, output_dir)}/sample")
    return flagged_df.select("doc_no", "cohort_size", "sample_size", "weight", "chosen")
