"""Templates learned from made-up messages, and their quality on the log table."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from enrichflow.plans.templates import learn_templates, learned_log_templates
from enrichflow.session import work_dir
from enrichflow.sources.tables import read_table


def test_planted_templates_are_recovered(spark):
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    files = [word() for _ in range(30)]
    texts = [f"user {word()} opened {rng.choice(files)} in {rng.randrange(900)} ms" for _ in range(3000)]
    texts += [f"greeting from {word()} {word()}" if i % 2 else f"greeting from {word()}" for i in range(400)]
    texts += ["job started", "job stopped", "", None, "job  stopped", "42"] + [word() for _ in range(50)]

    def learned(rows):
        df = spark.createDataFrame([(t, "x") for t in rows], "text string, template string").repartition(3)
        return dict(map(tuple, learn_templates(df).collect()))
    found = learned(texts)
    kinds = Counter(found.values())
    assert {"user <*> opened <*> in <*> ms", "greeting from <*>", "job started", "job stopped", "job <*> stopped", "<*>"} <= set(kinds)
    assert len(kinds) == 6 + 50  # words that stand alone are not variable
    rng.shuffle(texts)
    assert learned(texts + texts[:500]) == found
    assert learned([None]) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lines_of_one_kind_share_a_template(spark, data_root, folder):
    data_dir, out = f"{data_root}/{folder}", work_dir(spark, "test_templates")
    messages = {r.insert_id: r.message.split("\n")[0] for r in read_table(spark, data_dir, "job_logs").where("message is not null").collect()}
    got = {r.insert_id: r.template for r in learned_log_templates(spark, data_dir, out).collect()}
    assert set(got) == set(messages)
    kinds, templates = defaultdict(set), defaultdict(set)
    for line, text in messages.items():
        assert re.fullmatch(".*".join(map(re.escape, got[line].split("<*>"))), text.replace("«", "").replace("»", ""), re.S)
        kinds[re.sub("«[^»]*»|[0-9-]+", "#", text)].add(line)
        templates[got[line]].add(line)
    right = sum(len(lines) for lines in kinds.values() if templates[got[next(iter(lines))]] == lines)
    assert right >= 0.9 * len(messages)
    saved = {r.template: r.lines for r in spark.read.parquet(f"{out}/templates").collect()}
    assert saved == {t: len(lines) for t, lines in templates.items()}
