"""Table readers and writers for the database, snapshot files and the catalog."""

from collections.abc import Callable

from pyspark.sql import DataFrame

# Jobs read input through a function from table name to DataFrame. The `read` methods of a database,
# a landing folder and a layer all match this signature, so a job works with any of these sources.
TableReader = Callable[[str], DataFrame]
