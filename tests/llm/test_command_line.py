import pytest

from feedlake.llm.__main__ import main
from tests.llm.corpus import sample


def test_writes_query_result_to_output_dir(spark, tables, tmp_path):
    main(["personal_data", f"--data={tables}/sf0.01", f"--output={tmp_path}/found"])
    assert spark.read.parquet(f"{tmp_path}/found").count() == len(sample(tables))


def test_help_lists_queries(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert "near_duplicate_groups" in capsys.readouterr().out
