from datetime import date
from pathlib import Path

from tablemill.plans import people, runs
from tests.support import assert_rows

# Synthetic data: all names and numbers are fictitious.
EXPORT = """firstName:middleName:lastName:gender:birthDate:salary:ssn
Ána::Ruiz:F:1990-01-31:100:900-11-2222
ÁNA::RUIZ:F:1990-01-31:100:900112222
Ana::Ruiz:F:1990-01-31:100:900-11-2222
Ána::Ruiz:F:1990-01-31:101:900-11-2222

firstName:middleName:lastName:gender:birthDate:salary:ssn
"Bo":X:Li:M:1990-02-30:n/a:
"bo":x:li:M:1990-2-1:1.5:
too:few
too:many:Li:M:1990-01-01:1:900-00-0000:note
"""


def test_deduplication_ignores_case_and_hyphens(spark, tmp_path):
    (tmp_path / "people.txt").write_text(EXPORT, encoding="utf-8")
    birth_date = date(1990, 1, 31)
    assert_rows(
        people.deduplicate_people(spark, str(tmp_path), files=2),
        [
            (
                "ána::ruiz:900112222",
                "F",
                birth_date,
                100,
                "ÁNA",
                None,
                "RUIZ",
                "900112222",
                2,
            ),
            (
                "ana::ruiz:900112222",
                "F",
                birth_date,
                100,
                "Ana",
                None,
                "Ruiz",
                "900-11-2222",
                1,
            ),
            (
                "ána::ruiz:900112222",
                "F",
                birth_date,
                101,
                "Ána",
                None,
                "Ruiz",
                "900-11-2222",
                1,
            ),
            ('"bo":x:li:', "M", None, None, '"Bo"', "X", "Li", None, 2),
        ],
    )


def test_deduplication_overwrites_output_with_eight_files(spark, tmp_path, out):
    source = tmp_path / "people.txt"
    for num_people in (300, 9):
        source.write_text(
            "".join(f"A:B:C:F:2000-01-01:{salary}:0\n" for salary in range(num_people))
        )
        people.deduplicate_people(spark, str(source), out)
        assert len(list(Path(out, "people").glob("*.parquet"))) == 8
        assert spark.read.parquet(f"{out}/people").count() == num_people


def test_run_export_is_flattened_without_null_and_nan_entries(spark, tmp_path):
    (tmp_path / "runs.json").write_text(
        '{"run_id": "a", "experiment_id": 1, "params": {"x.y": "1", "gone": null},'
        ' "metrics": {"loss": 0.5, "bad": "NaN"}, "tags": {"note": "a \\"b\\"\\nc", "": "NaN"}}\n'
        '{"run_id": "b", "experiment_id": 1, "params": {}, "metrics": null}\n'
    )
    assert_rows(
        runs.flatten_run_export(spark, str(tmp_path)),
        [
            ("a", "params", "x.y", 1, "1", None),
            ("a", "metrics", "loss", 1, None, 0.5),
            ("a", "tags", "note", 1, 'a "b"\nc', None),
            ("a", "tags", "", 1, "NaN", None),
        ],
    )
