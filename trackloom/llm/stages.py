"""Run pipeline stages over a corpus, checkpointing each so an interrupted run can resume."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from trackloom.llm.corpus import read_documents
from trackloom.sources import files
from trackloom.sources.folder import get_table_path
from trackloom.sources.tables import OutputFolder

log = logging.getLogger(__name__)

# A stage maps (session, previous stage's documents, corpus directory) to its output.
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    corpus_dir: str,
    output_dir: str,
) -> DataFrame:
    """Write each stage's output to a table of the same name in ``output_dir``; return the last.

    Stages whose tables are already complete are skipped. Raises ``ValueError`` if the directory
    was initialized with different documents, labels or stages, since its tables would be stale.
    """
    folder = OutputFolder(spark, output_dir)
    input_paths = (get_table_path(corpus_dir, name) for name in ("documents", "labels"))
    request = {
        "inputs": [files.compute_fingerprint(spark, path) for path in input_paths],
        "stages": [name for name, _ in stages],
    }
    saved_request = folder.note("request").read()
    if saved_request is None:
        folder.note("request").write(**request)
    elif saved_request != request:
        raise ValueError(
            f"{output_dir} was begun from other inputs or stages; name a new folder"
        )

    docs = read_documents(spark, corpus_dir)
    for name, stage in stages:
        table = folder.table(name)
        docs = (
            table.read()
            if table.exists()
            else table.replace(stage(spark, docs, corpus_dir))
        )
        log.info("Stage %s is complete in %s", name, table.location)
    return docs
