"""What runs in tasks must not need a copy of the package on the executors."""

import subprocess
import sys

from pyspark import cloudpickle

from termloom.llm import (
    extraction,
    hard_negatives,
    kmeans,
    language,
    minhash,
    pivot_stars,
    toxicity,
    vector_search,
)

EXECUTOR_CALLABLES = [
    extraction._compute_votes,
    extraction._extract_article_batch,
    hard_negatives._scan,
    kmeans._update_assignments,
    language._Decoder,
    minhash._Sketcher,
    pivot_stars._link_tiles,
    toxicity._Scorer,
    vector_search._search_shards,
]


def test_task_code_loads_without_the_package():
    script = "import pickle, sys; sys.modules['termloom'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps(EXECUTOR_CALLABLES),
        check=True,
    )
