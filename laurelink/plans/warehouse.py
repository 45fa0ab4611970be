"""Jobs that build, load and audit the star schema."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from laurelink.analytics import reconciliation
from laurelink.errors import ConstraintError, ReconciliationError
from laurelink.integration import tracks
from laurelink.integration.awards import CategoryRules, with_decade
from laurelink.integration.deliveries import (
    combine_awards,
    renumber_listings,
    upsert_catalogue,
)
from laurelink.integration.metrics import integration_metrics
from laurelink.integration.prepared import (
    ARTIST_INPUT_COLUMNS,
    SONG_INPUT_COLUMNS,
    AUDIO_INPUT_COLUMNS,
    Integration,
)
from laurelink.operators.groups import union_all
from laurelink.quality.deliveries import gate_files
from laurelink.session import run_concurrently, create_literal_df
from laurelink.sources.award_files import import_awards
from laurelink.sources.files import Folder, write_json_report
from laurelink.sources.scratch import output_folder, scratch_folder, stage
from laurelink.sources.store import TableStore
from laurelink.sources.tables import (
    ALL_LOOKUPS,
    GENRE_LOOKUPS,
    TIER_LOOKUPS,
    Sources,
    read_table,
)
from laurelink.warehouse import batch_log, constraints, star, views
from laurelink.warehouse.differences import star_differences
from laurelink.warehouse.load import (
    LOG_TABLE,
    TABLES,
    Warehouse,
    inventory,
    read_current_log,
)
from laurelink.warehouse.star import DEFAULT_BATCH_ID, Star, StarBuilder


def _integration(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] = AUDIO_INPUT_COLUMNS,
    lookups: Sequence[str] = ALL_LOOKUPS,
) -> Integration:
    return Integration(Sources.read(spark, data_dir, lookups), columns)


def loaded_star(spark: SparkSession, warehouse_dir: str) -> Star:
    return Warehouse(Folder(spark, warehouse_dir)).star()


def scratch_star(spark: SparkSession, data_dir: str) -> Star:
    """Build and stage the star tables without checking constraints or writing to a warehouse."""
    return StarBuilder(_integration(spark, data_dir)).star().staged()


def get_star_and_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[Star, DataFrame]:
    """Return the star tables and batch log from the warehouse if one is given, otherwise from the source data."""
    if warehouse_dir:
        tables = Warehouse(Folder(spark, warehouse_dir)).tables()
        return (
            Star(**{name: tables[name] for name in star.STAR_TABLES}),
            tables[LOG_TABLE],
        )
    return scratch_star(spark, data_dir), read_table(spark, data_dir, "batch_log")


def open_warehouse(spark: SparkSession, data_dir: str, output: Folder) -> Warehouse:
    """Open the warehouse under ``output``, seeding its batch log from ``data_dir`` if it is new."""
    return Warehouse(output / "warehouse").start_log(
        read_table(spark, data_dir, "batch_log")
    )


def dim_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the artist dimension from both sources, with consecutive keys, counts and genre profile."""
    return StarBuilder(
        _integration(spark, data_dir, SONG_INPUT_COLUMNS, GENRE_LOOKUPS)
    ).dim_artist


def small_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the genre, year and award category dimensions and union them into one table."""
    sources = Sources.read(spark, data_dir)
    listings = tracks.with_genre_family(
        tracks.deduplicate_listings(sources.listings), sources.genre_families
    )
    classified_categories = CategoryRules(sources.category_rules).classify(
        sources.awards.select("category").distinct()
    )
    genres, categories = run_concurrently(
        spark,
        lambda: star.dim_genre(tracks.explode_performers(listings)),
        lambda: star.dim_award_category(classified_categories),
    )
    years = star.dim_year(with_decade(sources.awards))
    tables = {"dim_award_category": categories, "dim_genre": genres, "dim_year": years}
    return union_all(
        star.dimension_members(name, table) for name, table in tables.items()
    )


def fact_track_artist(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Build the track fact table with its artist and genre keys, and report unresolved keys."""
    integration = _integration(spark, data_dir)
    builder = StarBuilder(integration, batch_id)
    unresolved = builder.unresolved_keys(
        integration.performers_by_artist, "artist_key", "track_genre"
    )
    write_json_report(
        unresolved, output_folder(spark, output_dir), "unresolved_track_keys"
    )
    return builder.fact_track_artist


def fact_award(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
) -> DataFrame:
    """Build the award fact table with its year, category and artist keys, and report unresolved keys."""
    integration = _integration(spark, data_dir, SONG_INPUT_COLUMNS, TIER_LOOKUPS)
    builder = StarBuilder(integration, batch_id)
    unresolved = builder.unresolved_keys(
        integration.linked_awards, "artist_key", "category"
    )
    write_json_report(
        unresolved, output_folder(spark, output_dir), "unresolved_award_keys"
    )
    return builder.fact_award


def bridge_award_artist(
    spark: SparkSession, data_dir: str, batch_id: str = DEFAULT_BATCH_ID
) -> DataFrame:
    """Build the bridge table on surrogate keys, raising an error on unresolved keys or duplicate pairs."""
    integration = _integration(spark, data_dir, ARTIST_INPUT_COLUMNS, TIER_LOOKUPS)
    builder = StarBuilder(integration, batch_id)
    bridge = stage(builder.bridge_award_artist)
    award_keys = integration.linked_awards.selectExpr(star.AWARD_KEY_EXPR)
    constraints.require_no_violations(
        constraints.bridge_violations(bridge, award_keys, builder.artist_keys)
    )
    return bridge


def view_track_artist(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the SQL view ``view_track_artist``: track facts joined to genre and artist."""
    if warehouse_dir:
        return views.register_view(loaded_star(spark, warehouse_dir), views.TRACK_VIEW)
    return views.register_view(
        StarBuilder(_integration(spark, data_dir)), views.TRACK_VIEW
    )


def view_award(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Register the SQL view ``view_award``: award facts joined to year, category and artist."""
    if warehouse_dir:
        return views.register_view(loaded_star(spark, warehouse_dir), views.AWARD_VIEW)
    return views.register_view(
        StarBuilder(_integration(spark, data_dir, SONG_INPUT_COLUMNS, TIER_LOOKUPS)),
        views.AWARD_VIEW,
    )


def warehouse_inventory(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the layer, grain and row count of every warehouse table."""
    star_schema, log = get_star_and_log(spark, data_dir, warehouse_dir)
    return inventory({**star_schema.tables(), LOG_TABLE: log})


def check_warehouse_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows that violate each constraint, in the warehouse or in tables built from the sources."""
    star_schema = (
        loaded_star(spark, warehouse_dir)
        if warehouse_dir
        else scratch_star(spark, data_dir)
    )
    return constraints.star_violations(star_schema)


def diff_warehouse_states(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Preview the inserts, deletes and updates that loading the delivered files would make to the star schema.

    The baseline is the warehouse if one is given, otherwise a star schema built from the sources alone.
    """
    sources = Sources.read(spark, data_dir)

    def merge_listings() -> DataFrame:
        _, accepted_records = gate_files(read_table(spark, data_dir, "catalogue_csv"))
        return renumber_listings(
            stage(upsert_catalogue(sources.listings, accepted_records), compact=True)
        )

    def merge_awards() -> DataFrame:
        imported = import_awards(
            read_table(spark, data_dir, "award_csv"), TableStore(scratch_folder(spark))
        )
        return combine_awards(sources.awards, imported)

    def build_updated_star() -> Star:
        listings, awards = run_concurrently(spark, merge_listings, merge_awards)
        return (
            StarBuilder(
                Integration(
                    replace(sources, listings=listings, awards=awards),
                    AUDIO_INPUT_COLUMNS,
                )
            )
            .star()
            .staged()
        )

    get_baseline_star = (
        partial(loaded_star, spark, warehouse_dir)
        if warehouse_dir
        else partial(scratch_star, spark, data_dir)
    )
    return star_differences(
        *run_concurrently(spark, get_baseline_star, build_updated_star)
    )


def load_star_schema(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batch_id: str = DEFAULT_BATCH_ID,
    keep_loads: int | None = None,
) -> DataFrame:
    """Overwrite all star tables and log the batch atomically; a constraint violation aborts the commit.

    If ``keep_loads`` is set, older loads are then deleted as in ``clean_warehouse``.
    """
    integration = _integration(spark, data_dir)
    warehouse, star_schema = run_concurrently(
        spark,
        lambda: open_warehouse(spark, data_dir, output_folder(spark, output_dir)),
        lambda: StarBuilder(integration, batch_id).star(),
    )
    metrics = integration_metrics(integration).first().asDict()
    try:
        load_result = warehouse.load(star_schema, batch_id, metrics)
        rows_before, rows_after, committed = (
            load_result.rows_before,
            load_result.rows_after,
            True,
        )
    except ConstraintError:
        rows_before = rows_after = warehouse.row_counts()
        committed = False
    if keep_loads is not None:
        warehouse.free(keep_loads)
    rows = [
        (name, layer, rows_before[name], rows_after[name], committed)
        for name, (layer, _) in TABLES.items()
    ]
    schema = "table_name string, layer string, rows_before bigint, rows_after bigint, committed boolean"
    return create_literal_df(spark, rows, schema)


def clean_warehouse(
    spark: SparkSession, warehouse_dir: str, keep_loads: int = 1
) -> DataFrame:
    """Delete replaced and abandoned loads, retaining the latest committed loads and any still in progress.

    Return every stored folder with its state and size. Only data written by this application is deleted;
    a folder that is 'replaced' or 'abandoned' but not ``freed`` is safe for an administrator to remove.
    """
    warehouse = Warehouse(Folder(spark, warehouse_dir))
    if not warehouse.root.exists():
        raise FileNotFoundError(f"{warehouse_dir} does not exist")
    storage_entries = warehouse.holdings(keep_loads)
    warehouse.free(keep_loads)
    rows = [
        (*entry, not Folder(spark, entry.folder).exists()) for entry in storage_entries
    ]
    return create_literal_df(
        spark, rows, "folder string, state string, size_bytes bigint, freed boolean"
    )


def upsert_batch_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert committed load attempts into the stored batch log, keeping one row per batch."""
    warehouse = open_warehouse(spark, data_dir, output_folder(spark, output_dir))
    return warehouse.merge_attempts(read_table(spark, data_dir, "load_attempts"))


def recent_batches(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, size: int = 5
) -> DataFrame:
    """Return the latest loads with their fact and bridge row counts."""
    return batch_log.recent_batches(
        read_current_log(spark, data_dir, warehouse_dir), size
    )


def reconcile_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
    golden_counts: Mapping[str, int] | None = None,
    enforce: bool = False,
) -> DataFrame:
    """Reconcile the star schema and return the standard check results; with ``enforce``, raise if the report fails.

    The written report also checks the popularity KPI against a recomputed value and verifies any ``golden_counts``.
    It includes the exported statistics and the match audit if they exist in ``output_dir``.
    """
    output = output_folder(spark, output_dir)
    star_schema, log = get_star_and_log(spark, data_dir, warehouse_dir)
    exports = TableStore(output / "kpis").snapshot()
    metrics, kpi_mean = run_concurrently(
        spark,
        lambda: reconciliation.measure(
            star_schema, read_table(spark, data_dir, "genre_families")
        ),
        lambda: reconciliation.get_published_mean(star_schema, exports),
    )
    standard_results = reconciliation.run_standard_checks(metrics, log)
    extended_results = reconciliation.run_extended_checks(
        metrics, kpi_mean, golden_counts or {}
    )
    report = reconciliation.report(
        standard_results + extended_results,
        exports,
        output.latest_report("match_precision"),
    )
    output.add_report("reconciliation", report)
    if enforce and report["failed"]:
        raise ReconciliationError(
            f"the warehouse fails {report['totals'][reconciliation.FAIL]} checks"
        )
    return create_literal_df(spark, standard_results, reconciliation.FINDING_SCHEMA)
