"""Lines shared by many documents against a count of all lines."""

from __future__ import annotations

from collections import Counter

import pytest

from clubledger.llm import repeated_lines
from llm.rows import corpus, odd_texts, prose, with_odd_rows


def texts_with_menus() -> list[str | None]:
    menus = ["Home | About", "  home | about\t", "ÉTÉ", "été", "", "naïve\x00line"]
    return [f"{prose(i, 20)}\n{menus[i % 6]}\n{prose(i % 9, 6)}\r\n{menus[i % 4]}\n" for i in range(60)] + odd_texts()


def without_common(texts, documents):
    keys = [[line.strip(" \t\n\x0b\x0c\r").encode().lower() for line in (t or "").split("\n")] for t in texts]
    held = Counter(key for lines in keys for key in set(lines) if key)
    for text, lines in zip(texts, keys):
        kept = [line for line, key in zip((text or "").split("\n"), lines) if held[key] < documents]
        yield len(lines) - len(kept), "\n".join(kept)


@pytest.mark.parametrize("slots", [1 << 16, 512])
def test_common_lines_go_whatever_the_filter_holds(spark, slots):
    texts = texts_with_menus()
    kept = repeated_lines.drop_repeated_lines(corpus(spark, texts), documents=5, slots=slots).collect()
    found = {r["doc_id"]: (r["dropped_lines"], r["text"] or "") for r in kept}
    assert [found[i] for i in range(1, len(texts) + 1)] == list(without_common(texts, 5))


def test_the_first_document_may_keep_its_lines(spark):
    docs = corpus(spark, ["menu\na", "MENU\nb", "menu \nmenu", "c"])
    kept = repeated_lines.drop_repeated_lines(docs, documents=3, keep_first=True).collect()
    assert {r["doc_id"]: (r["text"], r["dropped_lines"]) for r in kept} == {1: ("menu\na", 0), 2: ("b", 1), 3: ("", 2), 4: ("c", 0)}


def test_odd_rows_and_empty_tables(spark):
    docs = with_odd_rows(spark, corpus(spark, texts_with_menus()))
    kept = repeated_lines.drop_repeated_lines(docs)
    assert kept.columns == [*docs.columns, "dropped_lines"] and kept.count() == docs.count()
    assert repeated_lines.drop_repeated_lines(docs.limit(0)).count() == 0
