"""Allocate a table's IDs in ranges so that multiple jobs can append concurrently."""

from pyspark.sql import SparkSession

from tilth import files

_UNUSED = "unused"


class IdSequence:
    """A sequence stored in a directory as one empty file named ``<next ID>.<last range start>.<last range owner>``.

    Reserving a range renames the file. This acts as a compare-and-swap: only one competing job can succeed.
    """

    def __init__(self, spark: SparkSession, directory: str):
        self._spark = spark
        self._folder = directory

    def start(self) -> None:
        if not files.exists(self._spark, self._folder):
            files.create_text_atomic(self._spark, f"{self._folder}/1.1.{_UNUSED}", "")

    def next_id(self) -> int:
        return self._state()[0]

    def reserve(self, count: int, owner: str) -> int:
        """Reserve ``count`` IDs and return the first. An immediate retry by ``owner`` gets the same range."""
        while True:
            state = next_id, last_range_start, last_owner = self._state()
            if last_owner == owner and next_id - last_range_start == count:
                return last_range_start
            if self._change(state, (next_id + count, next_id, owner)):
                return next_id

    def skip_past(self, max_id: int) -> None:
        """Advance the sequence past ``max_id``. An unused sequence starts at ``max_id + 1``, even if below 1."""
        while (state := self._state())[0] <= max_id or state[2] == _UNUSED:
            self._change(state, (max_id + 1, max_id + 1, "nobody"))

    def _state(self) -> tuple[int, int, str]:
        # Retry because a listing during a concurrent rename may return both names or neither.
        for _ in range(3):
            if len(filenames := files.list_names(self._spark, self._folder)) == 1:
                next_id, last_range_start, owner = filenames[0].split(".")
                return int(next_id), int(last_range_start), owner
        raise ValueError(
            f"{self._folder} must hold exactly one file, which names the next id"
        )

    def _change(self, expected_state: tuple, new_state: tuple) -> bool:
        return files.move(
            self._spark,
            *(
                f"{self._folder}/{'.'.join(map(str, state))}"
                for state in (expected_state, new_state)
            ),
        )
