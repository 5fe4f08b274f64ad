"""Distribute this library to Python workers on clusters where it isn't installed."""

import io
from functools import cache
from pathlib import Path
from zipfile import ZipFile

from pyspark import SparkContext
from pyspark.sql import SparkSession

import coverbook
from coverbook.sources.files import Location
from coverbook.sources.scratch import get_checkpoint_dir


def distribute_sources(spark: SparkSession) -> None:
    """Ship the library's source files to the executors, once per SparkContext."""
    _add_sources_zip(spark.sparkContext)


@cache
def _add_sources_zip(context: SparkContext) -> None:
    package_dir = Path(coverbook.__file__).parent
    archive = io.BytesIO()
    if not package_dir.is_dir():
        # The package was imported from an archive, which Spark has already distributed.
        return
    with ZipFile(archive, "w") as zip_file:
        for file in package_dir.rglob("*.py"):
            zip_file.writestr(
                str(file.relative_to(package_dir.parent)), file.read_bytes()
            )
    spark = SparkSession.active()
    staging_dir = Location(spark, get_checkpoint_dir(spark)).new_folder(
        "coverbook-code"
    )
    staging_dir.remove_at_exit()
    context.addPyFile(
        (staging_dir / "coverbook-sources.zip").create(archive.getvalue()).qualified()
    )
