"""Test running a job from the command line. The conversation is synthetic."""

from __future__ import annotations

from tests.support import make_df
from tillwatch.llm import cli


def test_cli_writes_job_result(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    turns = [(1, 0, "user", "Well?"), (1, 1, "assistant", "Yes")]
    conversations_df = make_df(
        spark, "conv_id long, turn long, role string, text string", *turns
    )
    conversations_df.write.parquet(f"{tmp_path}/conversations.parquet")

    cli.main(
        ["chat_examples", "--input", str(tmp_path), "--result", f"{tmp_path}/windows"]
    )
    (window,) = spark.read.parquet(f"{tmp_path}/windows").collect()
    assert window.text == "[INST]Well?[/INST]\n<s>Yes</s>\n"
    assert (len(window.input_ids), sum(window.loss_mask)) == (window.n_tokens, 1)
