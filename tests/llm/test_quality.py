"""Quality rules against a plain-Python count of the same measures."""

import re

from panelspark.llm import quality
from tests.conftest import data_root


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i : i + 5]), []).append(i)
    covered = {i + k for at in windows.values() if len(at) > 1 for i in at for k in range(5)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered)


def test_measures_equal_plain_python_on_odd_texts(spark):
    texts = [None, "", " \n\t", "a b c d", "a b c d e a b c d e", "x " * 40, "é\x0b😀 # $$\nl\nl\n l\n\n", "w x y\r\nz"]
    texts += [" ".join(str(i % 7) for i in range(3000))]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    rows = quality.text_measures(docs.drop("n_words")).collect()
    got = {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows}
    assert got == {i: measures(t) for i, t in enumerate(texts)}


def test_site_lines_go_and_depleted_documents_are_marked(spark):
    rows = [(i, f"story {chr(97 + i)} unlike the others, with its own words\nCookie notice 1{i}", "a") for i in range(20)]
    rows += [(100 + i, "one text with many copies\nsecond line", "b") for i in range(50)]
    rows += [(200 + i, f"t{chr(97 + i)}\nCookie notice {i}: this site has a long banner", "a") for i in range(20)]
    rows += [(300, None, None), (301, "", "a")]
    out = {r.doc_id: r for r in quality.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert len(out) == len(rows)
    assert out[3].clean_text == "story d unlike the others, with its own words" and not out[3].depleted
    assert out[120].clean_text == "one text with many copies\nsecond line"
    assert out[205].depleted and not out[300].depleted and not out[301].depleted
    assert out[300].clean_text is None


def test_pages_that_are_mostly_template_count_one_by_one(spark):
    letters = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    template = "\n".join(f"template line {letters(k)} of the site" for k in range(10))
    rows = [(i, f"{template}\nown {letters(i)}" if i < 24 else f"story {letters(i)}\nmore {letters(i)}", "a") for i in range(300)]
    out = quality.drop_site_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id for r in out if r.depleted} == set(range(24))
    assert all(r.clean_text == f"own {letters(r.doc_id)}" for r in out if r.doc_id < 24)


def test_verdicts_over_the_whole_table(spark):
    data = f"{data_root()}/sf0.001"
    out = {r.doc_id: r for r in quality.quality_verdicts(spark, data).collect()}
    for r in spark.read.parquet(f"{data}/documents.parquet").collect():
        o = out.pop(r.doc_id)
        n = measures(r.text)
        assert (o.n_words, o.word_chars, o.n_symbols, o.n_dup_lines, o.n_repeat_words) == n
        assert o.base_failed == (n[0] < 10 or 100 * n[4] > 20 * n[0])
    assert not out
