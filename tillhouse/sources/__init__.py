"""Source readers for the shop's database, the sales feed and competitor pages."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# A callable that loads a table by name, e.g. ``Warehouse.read`` or the result of ``folder_reader``.
Reader = Callable[[str], DataFrame]

# Maximum number of rows that a task fetches from the database per batch.
BATCH_ROWS = 200_000
