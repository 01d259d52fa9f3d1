"""The command line finds every job and stores a job's rows."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest

from regflow.__main__ import main
from regflow.plans import cleaning


def test_job_takes_its_parameters(spark, data_root, scratch):
    base = os.path.join(data_root, "sf0.001")
    out = os.path.join(scratch, "clean")
    main(["clean_companies", base, out, "--set", "period=2025-08"])
    assert pq.read_table(out).num_rows == cleaning.clean_companies(spark, base, "2025-08").count()
    with pytest.raises(SystemExit):
        main(["clean_companies", base, out, "--set", "month=8"])
