"""Which new files are accepted, and why the others are refused."""

from barsmith.plans.delivery import judged_files

FILES = "job_id string, files array<struct<filename string, size bigint, hash string>>"


def test_only_files_that_the_audit_finds_right_are_accepted(spark):
    deliveries = spark.createDataFrame([("J", [(name, 5, "sha256:aa") for name in ("good", "short", "other", "bare", "gone")])], FILES)
    landed = spark.createDataFrame(
        [("landing/J/good", 5, "AA"), ("landing/J/short", 4, "aa"), ("landing/J/other", 5, "bb"), ("landing/J/bare", 5, None),
         ("landing/J/stray", 5, "aa")], "path string, length long, sha256 string")
    names = ["good", "short", "other", "bare", "gone", "stray", "unknown", "good"]
    found = judged_files(spark.createDataFrame([(f"landing/J/{n}",) for n in names], "path string"), deliveries, landed)
    assert {r.path.rpartition("/")[2]: r.reason for r in found.collect()} == {
        "good": None, "short": "size_mismatch", "other": "hash_mismatch", "bare": "unverified", "gone": "missing",
        "stray": "unexpected", "unknown": "not in any manifest"}
