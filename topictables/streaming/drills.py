"""Fault injection to verify exactly-once delivery after a crash between the table write and the offset commit."""

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from topictables.sources.folders import Source
from topictables.streaming.materialize import Materializer
from topictables.tables.table import Batch

_INTERRUPTION_MESSAGE = (
    "recovery drill: interrupted between the table write and the offset commit"
)


class InterruptedMaterializer(Materializer):
    """Writes one batch and fails before committing offsets. A `Materializer` at the same location can recover."""

    def process(self, rows: DataFrame, batch: Batch) -> int:
        super().process(rows, batch)
        raise RuntimeError(_INTERRUPTION_MESSAGE)

    def crash(self, source: Source) -> None:
        """Run until the injected failure, or to completion if no input is pending. Other failures propagate."""
        try:
            self.drain(source)
        except StreamingQueryException as error:
            if _INTERRUPTION_MESSAGE not in str(error):
                raise
