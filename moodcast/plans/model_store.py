"""Saved models keyed by the inputs they were trained on.

Forecast and scoring jobs need the saved scorer and price model.  Training
them again for every job repeats identical work, so trained models are
kept under ``<shared folder>/moodcast/models/<kind>/<fingerprint>/``, where
the fingerprint covers the training inputs (path, size and modification
time of every input file), the training parameters and the version of the
rules that prepare the input.  A job loads the newest complete model for its
fingerprint, or trains and saves one.  A
model folder counts as complete once its last file set is committed.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from moodcast.session import shared_root


def _file_states(spark: SparkSession, path: str) -> list[str]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(conf)
    if not fs.exists(jpath):
        return [f"{path}:missing"]
    files = fs.listFiles(jpath, True)
    states = []
    while files.hasNext():
        st = files.next()
        states.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return sorted(states)


#: Raise this when cleaning, tokenizing or fitting changes: models made by older rules are then left alone.
RULES_VERSION = 1


def fingerprint(spark: SparkSession, inputs: Sequence[str], params: dict) -> str:
    digest = hashlib.sha256(f"rules {RULES_VERSION}".encode())
    for path in inputs:
        for state in _file_states(spark, path):
            digest.update(state.encode())
    digest.update(repr(sorted(params.items())).encode())
    return digest.hexdigest()[:32]


def _complete_versions(spark: SparkSession, folder: str, marker: str) -> list[str]:
    """The folders of complete models, in the order in which they were completed."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    jpath = jvm.org.apache.hadoop.fs.Path(folder)
    fs = jpath.getFileSystem(conf)
    if not fs.exists(jpath):
        return []
    done = []
    for st in fs.listStatus(jpath):
        version = st.getPath().toString()
        last = jvm.org.apache.hadoop.fs.Path(f"{version}/{marker}/_SUCCESS")
        if fs.exists(last):
            done.append((fs.getFileStatus(last).getModificationTime(), version))
    return [version for _, version in sorted(done)]


def model_folder(spark: SparkSession, kind: str, key: str, train: Callable[[str], None], marker: str,
                 retrain: bool = False) -> str:
    """Folder of a complete model for ``key``, training into a new version when needed.

    ``train(path)`` writes the model into ``path``; ``marker`` names the
    sub-folder it writes last.
    """
    base = f"{shared_root(spark).rstrip('/')}/moodcast/models/{kind}/{key}"
    if not retrain:
        versions = _complete_versions(spark, base, marker)
        if versions:
            return versions[-1]
    path = f"{base}/{uuid.uuid4().hex}"
    train(path)
    return path
