"""Texts that once stopped a whole job, and short benchmark items, on made-up rows."""

from __future__ import annotations

import os
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clickweave.llm import chat, decontamination, main_text, packing

SPACES = "a" + " " * 1_100_000 + "b\n" * 3


def test_a_million_spaces_are_packed_with_the_right_ids(spark):
    packed = packing.pack_documents(spark.createDataFrame([(1, SPACES)], "doc_id long, text string")).orderBy("piece").collect()
    vocabulary = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = np.array([*vocabulary.encode(SPACES, add_special_tokens=False).ids, packing.END_ID], "<u4")
    assert [r["ids_crc32"] for r in packed] == [zlib.crc32(ids[r["start"] : r["start"] + r["length"]].tobytes()) for r in packed]
    assert sum(r["length"] for r in packed) == len(ids)


def test_a_million_spaces_are_learnt_from_a_chat(spark):
    said = spark.createDataFrame([(1, 0, "user", SPACES), (1, 1, "assistant", SPACES)], "conv_id long, turn long, role string, text string")
    assert chat.formatted_digests(chat.format_conversations(said)).first()["loss_chars"] == len(SPACES)


@pytest.mark.parametrize("odd", ["<![foo[ x ]]>", "<![ [x]>", "<![if !IE]>", "<![CDATA[ x ]]>", "<!>", "<!-->", "<?php x ?>"])
def test_marked_sections_do_not_stop_a_page(odd):
    paragraph = "Made-up words of an article that runs on for a while and says little."
    page = f"<article><h1>Title here</h1>{odd}<p>{paragraph}</p></article>"
    assert paragraph in main_text.main_text(page, main_text.train())


def test_an_unended_marked_section_keeps_what_came_before():
    assert main_text.main_text("<article><p>Some words before it.</p><![foo[ x", main_text.train()) == "Some words before it."


def test_short_items_are_found_word_for_word(spark):
    rng = np.random.default_rng(1)
    words = ["red", "blue", "green", "seven", "moons"]
    texts = {i: " ".join(rng.choice(words, 12)) for i in range(80)} | {80: None, 81: "", 82: "Seven, blue moons! Red?"}
    items = {1: "seven blue moons red", 2: "Blue? Green.", 3: "moons", 4: "", 5: None, 6: "red red red", 7: "...", 8: "sevenblue"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]) for r in decontamination.leaks(documents, benchmark).collect()}
    plain = lambda text: " " + " ".join(re.findall(r"\w+", (text or "").lower())) + " "
    assert got == {(d, i) for d, t in texts.items() for i, x in items.items() if plain(x).strip() and plain(x) in plain(t)}
