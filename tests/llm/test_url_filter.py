from ledgerlake.llm.url_filter import judged, train


def labelled_urls(spark):
    """Made-up addresses: the two classes differ in the words of their hosts."""
    words = [("casino", 1), ("poker", 1), ("jackpot", 1), ("museum", 0), ("library", 0), ("garden", 0)]
    return spark.createDataFrame([(f"http://{form.format(w)}", blocked) for w, blocked in words for form in ("{}.com", "www.{}.net/", "m.{}.example.org/1")],
                                 "url string, blocked int")


def test_rules_then_regression(spark):
    cases = {  # url: host, path, rule
        "https://WWW.Example.com/en/1?q=/x#y": ("www.example.com", "/en/1", "www.example.com/en/"),
        "http://a.example.com/en/1": ("a.example.com", "/en/1", "example.com/en/"),
        "http://a.example.com/EN/1": ("a.example.com", "/EN/1", "com/"),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/"),
        "x://b.net/fr/": ("b.net", "/fr/", "net/fr/"), "http://museum.org": ("museum.org", "", None),
        "http://casino.com?x": ("casino.com", "", None), "no address": ("", "", None), None: ("", "", None), "": ("", "", None)}
    pages = spark.createDataFrame([(k, url, "own", "own") for k, url in enumerate([*cases, *cases])], "page_id long, url string, features string, host string")
    found = judged(pages, train(labelled_urls(spark))).collect()
    assert len(found) == 2 * len(cases)
    for row in found:
        assert (row.host, row.path, row.rule) == cases[row.url] and row.features == "own"
        assert row.rule is None or row.verdict == ("allow" if row.rule in ("com/", "www.example.com/en/") else "block")
    verdicts = {row.url: row.verdict for row in found}
    assert verdicts["http://museum.org"] == "allow" and verdicts["http://casino.com?x"] == "block"
