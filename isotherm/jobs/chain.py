"""Run the end-to-end pipeline in one application: replay, scoring and sync, sequentially or concurrently."""

import threading
from concurrent.futures import FIRST_COMPLETED, Executor, ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from isotherm.jobs.replay import replay
from isotherm.jobs.score import Scorer
from isotherm.jobs.sync import POLL_SECONDS, IndexSync
from isotherm.jobs.train import train
from isotherm.schema import PREDICTION_SCHEMA
from isotherm.sources.csv_files import CsvFiles
from isotherm.sources.cursor import Cursor
from isotherm.sources.index import folder_index
from isotherm.sources.sql import PREDICTIONS_TABLE, SqlTable
from isotherm.sources.tables import BatchTable
from isotherm.sources.topics import FolderTopic, Topic
from isotherm.streaming.runner import StreamSetup, stop_gracefully
from isotherm.streaming.scorer import SCORING_INTERVAL


@dataclass(frozen=True)
class Deployment:
    """The pipeline's sources, sinks and storage paths. `scorer_folder` holds the scorer's checkpoint."""

    model_path: str
    topic: Topic
    scorer_folder: str
    predictions: BatchTable | SqlTable
    sync: IndexSync

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Deployment":
        """Create a deployment backed only by a file system.

        The sync cursor tracks insertion time, because a replay sends readings far out of event-time order.
        """
        index = folder_index(spark, f"{folder}/index")
        cursor = Cursor(spark, f"{folder}/cursor")
        return cls(
            model_path=f"{folder}/model",
            topic=FolderTopic(spark, f"{folder}/topic"),
            scorer_folder=f"{folder}/scorer",
            predictions=BatchTable(
                spark, f"{folder}/{PREDICTIONS_TABLE}", PREDICTION_SCHEMA
            ),
            sync=IndexSync(index, cursor, tracking="inserted_at"),
        )

    @property
    def scorer(self) -> Scorer:
        return Scorer(self.model_path, self.predictions)

    def catch_up(self) -> None:
        """Score pending messages and sync the predictions."""
        self.scorer.run(self.topic, StreamSetup(self.scorer_folder))
        self.sync.poll(self.predictions)


def run_in_sequence(
    deployment: Deployment, history: CsvFiles, exports: CsvFiles
) -> None:
    """Train on the full history, replay the exports, score them and sync the predictions into the index.

    The exports are cast to the reading schema, so a malformed field affects only its own record.
    """
    train(history, deployment.model_path, train_percent=100)
    replay(exports, deployment.topic, infer_types=False)
    deployment.catch_up()


def _drain(query: StreamingQuery, expected_count: int, pool: Executor) -> None:
    """Block until the query has read `expected_count` messages, run out of input, or failed."""
    drain_future = pool.submit(query.processAllAvailable)
    while (
        sum(progress.numInputRows for progress in query.recentProgress) < expected_count
        and not drain_future.done()
    ):
        wait([drain_future], timeout=0.1)


def run_live(
    deployment: Deployment,
    exports: CsvFiles,
    *,
    score_every: str = SCORING_INTERVAL,
    poll_seconds: float = POLL_SECONDS,
) -> None:
    """Replay the exports while the scorer and the sync run at independent intervals, using the saved model.

    When the replay finishes, the running scorer drains the topic and a final sync poll runs
    immediately. A failure in any of the three jobs is propagated.
    """
    scoring_query = deployment.scorer.start(
        deployment.topic, StreamSetup(deployment.scorer_folder, score_every)
    )
    stop_event = threading.Event()
    run_replay, run_sync = map(
        inheritable_thread_target(exports.spark), (replay, deployment.sync.follow)
    )
    with ThreadPoolExecutor() as pool:
        replay_future = pool.submit(
            run_replay, exports, deployment.topic, infer_types=False
        )
        sync_future = pool.submit(
            run_sync, deployment.predictions, stop_event, poll_seconds
        )
        try:
            wait([replay_future, sync_future], return_when=FIRST_COMPLETED)
            if not sync_future.done():
                _drain(scoring_query, replay_future.result().messages_sent, pool)
        finally:
            stop_event.set()
            stop_gracefully(scoring_query)
    sync_future.result()
    deployment.catch_up()
