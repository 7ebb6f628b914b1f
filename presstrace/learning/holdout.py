"""Train/test splitting by run."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TRAIN, TEST = "train", "test"


def split(has_label: Column, unlabelled_split: str, test_modulus: int = 5) -> Column:
    """Assign labelled rows to ``test`` if their run id is divisible by ``test_modulus``, else to ``train``.

    Whole runs are held out to avoid data leakage, because neighbouring bins of one run are near-duplicates.
    """
    return F.when(
        has_label, F.when(F.col("run_uuid") % test_modulus == 0, TEST).otherwise(TRAIN)
    ).otherwise(unlabelled_split)
