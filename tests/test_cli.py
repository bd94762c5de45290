"""The command line runs a refresh and a change application end to end."""

import os

from lakehold import cli


def test_refresh_and_apply_changes(spark, tmp_path, capsys):
    sf = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    cli.main(["refresh", "--prefix", str(tmp_path / "lake"), "--users", f"{sf}/user_landing.parquet",
              "--spend", f"{sf}/spend_landing.parquet", "--shuffle-partitions", "8"])
    cli.main(["apply-changes", "--prefix", str(tmp_path / "tx"), "--changes", f"{sf}/transaction_changes.parquet",
              "--feed", "transactions", "--shuffle-partitions", "8"])
    out = capsys.readouterr().out
    assert "users_gold rows:" in out and "live transactions:" in out
    gold = int(out.split("users_gold rows:")[1].split()[0])
    assert gold > 0
    # a second refresh over the same landing changes nothing
    cli.main(["refresh", "--prefix", str(tmp_path / "lake"), "--users", f"{sf}/user_landing.parquet",
              "--spend", f"{sf}/spend_landing.parquet", "--shuffle-partitions", "8"])
    again = capsys.readouterr().out
    assert int(again.split("users_gold rows:")[1].split()[0]) == gold
