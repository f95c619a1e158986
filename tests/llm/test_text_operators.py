"""Encoding, packing, quality, language, page and chat operators on small rows made up for the tests."""

from __future__ import annotations

import os
import random
import re
import textwrap
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scriptorium.llm import byte_bpe, chat_format, language_id, license_scan, license_texts, main_text, packing, quality_rules

TEXTS = ["", None, "It's 12345 o'clock,  they'LL say\n\n so  ", "aaaaaaaaaaaaa" * 300, "ab" * 2000, "é漢\x00\x1c字 \U0001F600" * 40,
         "plain words " * 3000, "<|endoftext|>", "ΣΑΣ ΟΔΟΣ", "é e"]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([*enumerate(TEXTS), (2, TEXTS[2]), (None, "x y")], "doc_id long, text string").withColumn("ids", F.lit(1))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_byte_bpe_equals_the_reference_encoder(docs):
    import tiktoken
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(docs, path), path).collect()
    expected = [*enumerate(TEXTS), (2, TEXTS[2]), (None, "x y")]
    got = [(r.doc_id, np.frombuffer(r.ids, "<u4").tolist(), bytes(r.decoded)) for r in rows]
    assert sorted(got, key=repr) == sorted(((i, known.encode_ordinary(t or ""), (t or "").encode()) for i, t in expected), key=repr)
    encoder, rng = byte_bpe.ByteBpe(ranks), random.Random(1)
    for _ in range(300):
        text = "".join(rng.choices("aabcdeinorst é漢\n'", k=rng.randint(1, 300)))
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == known.encode_ordinary(text)


def test_packing_places_every_token_once(docs):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    known.encode_special_tokens = True
    pieces = packing.pack_documents(docs, path, capacity=256).collect()
    filled, texts = defaultdict(list), defaultdict(list)
    for piece in pieces:
        filled[piece.sequence_id].append((piece.offset, piece.length))
        texts[piece.doc_id].append((piece.start, np.frombuffer(piece.ids, "<u4").tolist()))
    for parts in filled.values():
        ends = np.cumsum([length for _, length in sorted(parts)])
        assert [offset for offset, _ in sorted(parts)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert len(filled) == -(-sum(piece.length for piece in pieces) // 256)
    for i, text in enumerate(TEXTS):
        if i != 2:  # two rows have id 2
            assert sum((ids for _, ids in sorted(texts[i])), []) == [*known.encode(text or "", add_special_tokens=False).ids, 1]


def test_packing_prefers_the_cheapest_sequence():
    pieces = packing.place_pieces([60, 50, 50, 40], 100, 0.1)
    loads = Counter()
    for _, _, length, sequence, _ in pieces:
        loads[sequence] += length
    assert sorted(loads.values()) == [100, 100] and len(pieces) == 4


def test_quality_measures_and_host_verdicts(spark):
    good = " ".join(f"word{i}" for i in range(40))
    junk = "win *** now ### " * 20
    rows = [(i, good + str(i), "good.example") for i in range(30)] + [(100 + i, junk + str(i), "bad.example") for i in range(30)]
    rows += [(300 + i, f"{good} {i}", f"host{i % 9}.example") for i in range(45)]
    rows += [(200, good, "bad.example"), (201, None, None), (202, junk, "small.example"), (203, good, "small.example"),
             (204, "a b c\n\na b c\n x \n" + good, "good.example")]
    got = {r.doc_id: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].kept for i in range(30)) and not any(got[100 + i].kept for i in range(30))
    assert not got[200].kept and not got[200].base_failed  # its host mostly fails
    assert got[203].kept and not got[202].kept  # one failure does not condemn a small host
    assert (got[201].n_words, got[201].base_failed, got[204].n_dup_lines) == (0, True, 1)
    words = junk.split() + ["0"]
    windows = Counter(tuple(words[p:p + 8]) for p in range(len(words) - 7))
    covered = {p + k for p in range(len(words) - 7) if windows[tuple(words[p:p + 8])] > 1 for k in range(8)}
    measured = quality_rules.measure(spark.createDataFrame([(" ".join(words),)], "text string"), F.col("text")).first()
    assert (measured.n_repeat_words, measured.n_symbols) == (len(covered), 120)


def test_repeated_lines_are_compared_as_written(spark):
    texts = ["a\r\nb\r\na\r\n", " x\nx", "x\n\n\nx\n", " \n \n", None]
    rows = quality_rules.measure(spark.createDataFrame([*enumerate(texts)], "i int, text string"), F.col("text")).collect()
    assert [row.n_dup_lines for row in sorted(rows)] == [1, 0, 1, 0, 0]


def test_languages_of_held_out_texts(spark):
    rng = random.Random(5)
    syllables = {"north": "ska berg fjor hol sund vik".split(), "south": "ola rio mente cion tar ez".split()}
    rows = [(i, lang, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(60)))
            for i, lang in enumerate(["north", "south"] * 40)]
    labelled = spark.createDataFrame(rows[:40], "doc_id long, lang string, text string")
    unlabelled = spark.createDataFrame([*((i, text) for i, _, text in rows[40:]), (900, None), (901, "12 !")], "doc_id long, text string")
    got = {r.doc_id: r.lang_pred for r in language_id.identify(unlabelled, language_id.learn(labelled)).collect()}
    assert got == {**{i: lang for i, lang, _ in rows[40:]}, 900: "und", 901: "und"}
    nothing = language_id.learn(labelled.filter("lang is null"))
    assert {r.lang_pred for r in language_id.identify(unlabelled, nothing).collect()} == {"und"}


def test_phrases_are_longest_matches():
    sample, text = "abracadabra cad", "abrabracadx dab"
    parser = language_id._Parser(language_id.LanguageModel(("one",), (sample,)))
    count, start = 1, 0
    for end in range(1, len(text) + 1):
        if text[start:end] not in sample:
            count, start = count + 1, end - 1 if text[end - 1] in sample else end
    assert parser.phrases([language_id._codes(text.encode("utf-32-le"))])[0, 0] == count


def page(i: int) -> str:
    return (f"<html><head><title>t{i}</title><style>p{{}}</style></head><body><div class='menu'>m{i}</div><script>x('</p>')</script>"
            f"<div><p>Subscribe today</p></div><section><h2>Title {i}</h2><p>One <b>bold {i}<br>&amp; more<p>Last  line\n{i}</section>"
            f"<div id=comments>said {i}</div><footer>f{i}</footer>")


def test_wrappers_drop_what_all_pages_of_a_host_say(spark):
    rows = [(i, f"http://host.example/{i}", page(i)) for i in range(8)] + [(90, "http://other.example/", page(90)), (91, None, None), (92, "x", "")]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    for i in range(8):
        assert got[i] == f"Title {i}\nOne bold {i} & more\nLast line {i}"
    assert got[90].startswith("Subscribe today\nTitle 90") and got[91] == got[92] == ""


def test_articles_and_copies_are_no_template(spark):
    recipes = [(i, f"http://cook.example/{i}", f"<p>Cooking<article><h2>Ingredients</h2><p>Salt {i}</article>") for i in range(8)]
    copies = [(10 + i, f"http://copy.example/{i}", f"<!-- {i} --><div><h1>Only</h1></div><table><tr><td>One</table>") for i in range(8)]
    others = [(20 + i, f"http://copy.example/n{i}", f"<div><h1>Other {i}</h1></div>") for i in range(8)]
    pages = spark.createDataFrame(recipes + copies + others, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got == {**{i: f"Ingredients\nSalt {i}" for i in range(8)}, **{10 + i: "Only\nOne" for i in range(8)},
                   **{20 + i: f"Other {i}" for i in range(8)}}


def test_wrappers_drop_what_all_articles_of_a_host_say(spark):
    rows = [(i, f"http://host.example/{i}", f"<article><h1>Soup</h1><div>Get our app today.</div><p>Soup number {i}.</p></article>") for i in range(6)]
    rows += [(10 + i, f"http://few.example/{i}", f"<article><div>Get our app today.</div><p>Soup {i}.</p></article>") for i in range(2)]
    got = {r.page_id: r.text for r in main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Soup\nSoup number {i}." for i in range(6)}, **{10 + i: f"Get our app today.\nSoup {i}." for i in range(2)}}


def main_text_of(source: str) -> str:
    return "\n".join(block for _, block in main_text.main_blocks(main_text.read_page(source)[1]))


def test_icons_do_not_end_an_article():
    for icon in ("<svg class='a>b' />", "<svg/>", "<svg-icon name=x></svg-icon>", "<svg><text>drawn</text></svg>"):
        assert main_text_of(f"<article><p>Before<p>{icon}After</article>") == "Before\nAfter"


def test_articles_in_wrappers_named_like_furniture():
    for word in main_text.FURNITURE_WORDS:
        side = "<div class=sidebar>Aside</div><p>Loose</p>"
        assert main_text_of(f"<div class='content-{word}-wrap'>{side}<main><article><p>Said</article></main></div>") == "Said"
        assert main_text_of(f"<form id={word}>{side}<article class=with-sidebar><p>Said</article></form>") == "Said"
        assert main_text_of(f"<main><div class={word}><h1>Title</h1><article><p>Said</article></div></main>") == "Title\nSaid"
    assert main_text_of("<article><header class=entry-header><h1>Title</h1></header><p>Said<div id=comments><article>Reply</article></div>"
                        "</article><div class=related><article>Teaser</article></div><aside><article>More</article></aside>"
                        "<div id=comments><article class=comment>Reply</article></div>") == "Title\nSaid"


@pytest.mark.parametrize("source, expected", [
    ("<article><h2 id='search'>Search</h2><p>One</article>", "Search\nOne"),
    ("<article><section id='related-work'><p>Earlier</section><section id=search><h2>Search</h2></section><section id=comments>Nice</section></article>", "Earlier\nSearch"),
    ("<div class='share-price'>12</div>", "12"),
    ("<article><p title=it's>One</p><p>Don't lose this</p></article>", "One\nDon't lose this"),
    ("<div class='post-header'><h1>Title</h1></div><div class='site-header'>Site</div><p>One", "Title\nOne"),
    ("<article><p>One <span class='ad'>Buy <span>now</span></span>two</p></article>", "One two"),
    ("<article><p>One <span class=ad>Buy<p>Two</article>", "One\nTwo"),
    ("<p data-id=menu title='a > b'>One</p>", "One"),
])
def test_only_clear_furniture_is_cut(source, expected):
    assert main_text_of(source) == expected


def test_tree_matching_keeps_order_and_parents():
    assert main_text.match_trees(["r", ["a", ["b"]], ["c"]], ["r", ["x"], ["a", ["b"]], ["c"]]) == {0: 0, 1: 2, 2: 3, 3: 4}
    assert main_text.match_trees(["r"], ["s"]) == {}


def test_licenses_in_any_spelling(spark):
    whole = "Copyright (c) 2020 Somebody\n\n" + re.sub("License", "LICENCE", license_texts.MIT).replace(",", " ,")
    rows = [(1, whole), (2, "Some prose.\n  released under the MIT licence\nMore."), (3, None), (4, "Not licensed under the MIT License, sorry.")]
    got = {r.doc_id: (r.text_license, r.line_licenses) for r in license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"]) and got[3] == got[4] == (None, [])


def test_entire_licenses_in_any_line_length(spark):
    folder = os.path.join(os.path.dirname(license_texts.__file__), "licenses")
    rows = []
    for name in os.listdir(folder):
        with open(os.path.join(folder, name), encoding="utf-8") as file:
            rows.append((name.removesuffix(".txt"), file.read()))
    texts = dict(rows)
    for name in ("Apache-2.0", "MPL-2.0", "CC0-1.0", "CC-BY-4.0", "CC-BY-SA-4.0"):
        rows.append((name, "\n\n".join(textwrap.fill(part, 100, break_on_hyphens=False) for part in re.split(r"\n\s*\n", texts[name]))))
    rows.append(("GPL-3.0-only", texts["GPL-3.0-only"].partition("END OF TERMS AND CONDITIONS")[0]))
    bsd = license_texts.BSD.format(title="", rights="All rights reserved.\n", first="* ", second="* ", names="* " + license_texts.BSD_NAMES, owner="OWNER")
    rows.append(("BSD-3-Clause", "Copyright (c) 2020, Somebody\n" + bsd))
    got = license_scan.scan_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(got) == len(rows) and [(r.doc_id, r.text_license) for r in got if r.doc_id != r.text_license] == []


def test_conversations_are_read_back_exactly(spark):
    # made-up turns that imitate the template's own marks
    said = [(1, 0, "system", "be\\brief"), (1, 1, "user", "### user:\n</turn>\n"), (1, 2, "assistant", "\\### a </turn> \\"),
            (2, 0, "assistant", "first"), (2, 1, None, None), (3, 0, "us:er", "</turn"), (3, 1, "assistant", "\n")]
    written = chat_format.format_conversations(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"))
    rows = chat_format.read_conversations(written.select("conv_id", "in_order", chat_format.training_text(F.col("segments")).alias("written"),
                                                         chat_format.learnt_text(F.col("segments")).alias("learnt"))).collect()
    for row in rows:
        own = [(role or "", text or "") for conv, _, role, text in said if conv == row.conv_id]
        assert [(turn.role, turn.text) for turn in row.turns] == own
        assert row.learnt == "".join(text for role, text in own if role == "assistant")
    assert {row.conv_id: row.in_order for row in rows} == {1: True, 2: False, 3: False}
