"""One-off repairs of the readings table. Each repair is atomic."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_micros

from tilth.functions.temporal import from_unix_micros
from tilth.plans import corrections
from tilth.warehouse.star import READINGS
from tilth.warehouse.table import ConcurrentWriteError
from tilth.warehouse.warehouse import Warehouse


def renumber_readings(
    warehouse: Warehouse, readings: DataFrame | None = None
) -> DataFrame:
    """Deduplicate the table's rows (or ``readings``, if given), assign consecutive ids and overwrite the table.

    Returns the renumbered rows, each with its ``old_id``.
    """
    table = warehouse.table(READINGS)
    parts = table.parts()
    renumbered_df = corrections.renumbered(
        table.read(parts) if readings is None else readings
    )
    staged = table.stage(renumbered_df)
    if table.parts() != parts:
        raise ConcurrentWriteError(
            f"rows were added to {table.name} while it was being renumbered"
        )
    table.publish(staged, replacing=parts)
    return renumbered_df


def repair_flat_timestamps(warehouse: Warehouse) -> DataFrame:
    """Redistribute historical readings loaded with a single timestamp across the preceding week.

    Only day partitions containing such a timestamp are rewritten; other days that receive rows are appended to.
    Returns the moved rows, each with its ``old_ts``.
    """
    table = warehouse.table(READINGS)
    all_parts = table.parts()
    flat_timestamps = corrections.flat_stamps(table.read(all_parts))
    affected_days = {from_unix_micros(ts).date() for ts in flat_timestamps}
    affected_parts = [part for part in all_parts if part.day in affected_days]

    affected_df = table.read(affected_parts)
    is_flat = unix_micros("reading_ts").isin(*flat_timestamps).eqNullSafe(True)
    moved_df = corrections.spread_flat_readings(
        affected_df.filter(is_flat), flat_timestamps
    )
    if affected_parts:
        table.rewrite(
            affected_parts,
            affected_df.filter(~is_flat).unionByName(moved_df.drop("old_ts")),
        )
    return moved_df
