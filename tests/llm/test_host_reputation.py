"""Verdicts on hosts that are known to be bad and on ordinary ones."""

from salescope.llm import queries

# Made-up hosts, none of which a rule fits, and how many pages each has.
BAD = {"www.spam-farm.example.com": 20, "blog.adult-x.example.org": 15, "www.cheap-pills.example.com": 18, "free-bets.example.com": 1, "casino-win.example.org": 2}
ORDINARY = {"news.example.com": 200, "organic-farm.example.com": 30, "www.adult-education.example.org": 12, "track.example.org": 1, "essex.example.org": 3}
NOISY_HOST = "quiet-name.example.org"


def test_bad_hosts_are_blocked_and_ordinary_ones_are_not(spark, tmp_path):
    # Made-up pages; every twelfth one has words that end in symbols, on whatever host.
    rows = [(f"http://{host}/it/{i}", "<p>word!! word!! word!! word!!</p>" if i % 12 == 5 or host == NOISY_HOST else "<p>some words on a page</p>")
            for host, n in {**BAD, **ORDINARY, NOISY_HOST: 20}.items() for i in range(n)]
    spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = {(r.host, r.verdict) for r in queries.url_verdicts(spark, str(tmp_path)).collect()}
    assert verdicts == {(host, "block") for host in [*BAD, NOISY_HOST]} | {(host, "allow") for host in ORDINARY}
