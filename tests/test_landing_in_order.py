"""Lines landed in order are staged without another shuffle, with the rows and keys of ``stage``."""

import tempfile

from pyspark.sql import functions as F

from starhouse.operators import extract
from starhouse.sources import zones
from tests.conftest import tables
from tests.test_shuffles import plan_of

SMALL = tables("sf0.001")


def test_lines_landed_in_order_are_staged_alike_without_a_shuffle(spark):
    lines = spark.read.parquet(f"{SMALL}/sales_extract.parquet")
    lines = lines.unionByName(lines.where("line_no % 7 = 0")).repartition(5)  # made up: some lines delivered twice
    path = tempfile.mkdtemp(prefix="raw-") + "/raw"
    zones.write_in_order(lines, path)
    landed = zones.read_in_order(spark, path)
    same = landed.select(*lines.columns)
    assert same.exceptAll(lines).count() == 0 and lines.exceptAll(same).count() == 0
    assert landed.where("repeated").count() == lines.count() - lines.distinct().count() > 0

    staged, quarantine = extract.stage_in_order(landed, 10)
    assert "Exchange hash" not in plan_of(staged) and "Exchange range" not in plan_of(staged)
    want, refused = extract.stage(lines, 10)
    assert staged.exceptAll(want).count() == 0 and staged.count() == want.count()
    assert quarantine.exceptAll(refused).count() == 0 and quarantine.count() == refused.count() > 0
    assert staged.agg(F.max("sales_sk")).first()[0] == 10 + want.count()
