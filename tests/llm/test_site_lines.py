"""Which repeated lines go and which stay."""

from salescope.llm import site_lines


def test_passages_stay_once_on_whatever_sites(spark):
    passage, short = " ".join(f"word{i}" for i in range(51)), " ".join(f"word{i}" for i in range(50))
    rows = [(i, f"text {i}\n{passage}\n{short}", "one site") for i in range(5)] + [(9, f"{passage} more\n{passage} more", "one site")]
    found = {r.doc_id: r.text for r in site_lines.remove_shared_lines(spark.createDataFrame(rows, "doc_id long, text string, site string"), "site").collect()}
    assert found == {0: rows[0][1], 9: rows[5][1]} | {i: f"text {i}\n{short}" for i in range(1, 5)}
