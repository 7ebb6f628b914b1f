"""The command line. Master, memory and ``spark.checkpoint.dir`` come from ``spark-submit``."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from presstrace.cli.options import build_parser, load_settings
from presstrace.config import SettingsError
from presstrace.schema import SchemaError
from presstrace.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session or a new one. Exit with a message on settings or schema errors."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("presstrace").setLevel(logging.INFO)
    try:
        config = load_settings(args)
        spark = SparkSession.getActiveSession() or start_session(
            settings={"spark.log.level": args.spark_log_level}
        )
        args.command(spark, config, args)
    except (SettingsError, SchemaError) as error:
        raise SystemExit(f"presstrace: {error}") from error
