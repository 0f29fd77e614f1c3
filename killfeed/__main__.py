"""Command line: ``python -m killfeed NAME FOLDER [OUT]``.

Runs job NAME over the tables in FOLDER and shows the first rows, or writes
the whole result as Parquet to OUT.

``python -m killfeed collect FOLDER ROOT [SERVERS TOPIC]`` publishes the folder's
channel messages as they appear, to a Kafka topic or a table, and keeps an event
store under ROOT current from them until it is stopped.

``python -m killfeed live FOLDER ROOT SERVERS TOPIC`` keeps an event store under
ROOT current from a Kafka topic until it is stopped (needs Spark's Kafka package).
"""

from __future__ import annotations

import sys

from .catalog import JOBS
from .plans import live
from .plans.streams import ingest_topic
from .session import local_session


def main(argv: list[str]) -> int:
    if argv[:1] == ["live"] and len(argv) == 5:
        ingest_topic(local_session(), *argv[1:]).awaitTermination()
        return 0
    if argv[:1] == ["collect"] and len(argv) in (3, 5):
        spark = local_session()
        queries = list(live.start(spark, *argv[1:]))
        spark.streams.awaitAnyTermination()
        return int(any(q.exception() for q in queries))
    if len(argv) < 2 or argv[0] not in JOBS:
        print(__doc__.strip())
        print("jobs:", ", ".join(sorted(JOBS)))
        return 2
    spark = local_session()
    df = JOBS[argv[0]](spark, argv[1])
    if len(argv) > 2:
        df.write.mode("overwrite").parquet(argv[2])
    else:
        df.show(20, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
