"""Boilerplate lines against a plain count, and odd rows."""

from collections import defaultdict

from oncelog.llm import line_dedup


def plain_boilerplate(rows: list[tuple], ratio: float, least: int) -> dict[str, set]:
    """Boilerplate lines of each site; rows are ``(site, text)``."""
    pages = {(s, t) for s, t in rows if s is not None and t is not None}
    total, on = defaultdict(int), defaultdict(int)
    for site, text in pages:
        total[site] += 1
        for line in {x.strip(" \t\r") for x in text.split("\n")} - {""}:
            on[site, line] += 1
    found = defaultdict(set)
    for (site, line), n in on.items():
        if n >= least and n > ratio * total[site]:
            found[site].add(line)
    return found


def test_lines_above_the_ratio_go(spark):
    rows = [("a.com", f"menu \n\nbody {i}\nbody {i}\n{'sometimes' if i < 3 else 'x'}{i}\nfooter\r") for i in range(8)]
    rows += [("a.com", "copied page\nwith lines")] * 30
    rows += [("b.com", "menu\nother"), ("b.com", None), (None, "menu\nfooter"), ("b.com", ""), ("a.com", "menu")]
    pages = spark.createDataFrame([(i, *r, "mine") for i, r in enumerate(rows)], "doc_id long, source string, text string, site string")
    found = {r["doc_id"]: r for r in line_dedup.drop_boilerplate(pages, ratio=0.5).collect()}
    assert len(found) == len(rows)
    assert found[1]["text"] == "\nbody 1\nbody 1\nsometimes1" and found[1]["dropped_lines"] == 2
    assert [found[8]["text"], found[8]["dropped_lines"]] == ["copied page\nwith lines", 0]
    assert [found[i]["text"] for i in range(38, 43)] == ["menu\nother", None, "menu\nfooter", "", ""]
    assert found[39]["dropped_lines"] == 0 and found[42]["dropped_lines"] == 1
    assert found[1]["site"] == "mine"


def test_lines_of_a_section_go_from_every_site(spark):
    # Made-up sites; the notice is on one page in twenty of each, the menu on all pages of the small ones.
    rows = [(f"s{n}", f"own {n} {i}\n" + ("notice" if i % 20 == 0 else "more")) for n in (100, 400, 1000) for i in range(n)]
    rows += [(f"s{n}", f"menu\nown {n} {i}") for n in (1, 2, 3, 4) for i in range(n)]
    rows += [("s100", f"edited page\nversion {i}") for i in range(2)]
    pages = spark.createDataFrame(rows, "source string, text string")
    found = {tuple(r) for r in line_dedup.drop_boilerplate(pages).select("source", "text").collect()}
    gone = {"notice", "more", "menu"}
    expected = {(s, "\n".join(x for x in t.split("\n") if s == "s1" or x not in gone)) for s, t in rows}
    assert found == expected


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = spark.read.parquet(f"{folder}/documents.parquet").collect()
    common = plain_boilerplate([(r["source"], r["text"]) for r in rows], line_dedup.BOILERPLATE_RATIO, line_dedup.LEAST_PAGES)
    assert sum(map(len, common.values())) > 0
    found = {r["doc_id"]: r["text"] for r in line_dedup.documents_without_boilerplate(spark, folder).collect()}
    for r in rows:
        kept = [x for x in (r["text"] or "").split("\n") if x.strip(" \t\r") not in common[r["source"]]]
        assert found[r["doc_id"]] == (None if r["text"] is None else "\n".join(kept))


def test_edited_copies_keep_their_article(spark):
    article = [f"line {i} of an article that is there in several versions" for i in range(20)]
    rows = [("a", "menu\n" + "\n".join(x if i != 5 * n else f"edited {n}" for i, x in enumerate(article))) for n in range(4)]
    rows += [("a", f"menu\nan article of its own {n}\nwith another line {n}") for n in range(96)]
    rows += [("b", "\n".join([*article, "old"])), ("b", "\n".join([*article, "new"]))]
    columns = "source string, text string, boilerplate int, own int, row int, part int, site int, lines int, kept int"
    pages = spark.createDataFrame([(*r, *range(7)) for r in rows], columns)
    found = line_dedup.drop_boilerplate(pages).collect()
    assert sorted((r["source"], r["text"]) for r in found) == sorted((s, t.removeprefix("menu\n")) for s, t in rows)
    assert all(tuple(r)[2:9] == tuple(range(7)) for r in found)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, source string, text string")
    assert line_dedup.drop_boilerplate(none).count() == 0
