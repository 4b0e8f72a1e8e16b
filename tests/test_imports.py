"""Raw text files: the headerless play log and the catalog documents."""

import json

import pytest

from stayline.plans.catalog import import_catalog
from stayline.plans.play import import_play_log


def test_play_log_import(spark, scratch_dir):
    # records made up for the test: quotes, commas, a line break, short and long rows
    text = '\n'.join(['1,"Alpha, Part 2",play,2.5,0', '1,"Say ""Hi""\nBob",play, 1e3 ', '2, Beta ,Play,NaN,0,9,9',
                      ',Gamma,play,1,0', '3,,purchase,1.0,0', '4,NA,,"1,5",0', '5,Delta', '6,"C:\\",play,-1,0'])
    with open(scratch_dir + "/log.csv", "w") as f:
        f.write(text + "\n")
    got = {tuple(r) for r in import_play_log(spark, scratch_dir).collect()}
    assert got == {(1, "Alpha, Part 2", "play", 2.5, None), (1, 'Say "Hi"\nBob', "play", 1000.0, None),
                   (2, " Beta ", "Play", None, "bad_value"), (None, "Gamma", "play", 1.0, "missing_user"),
                   (3, None, "purchase", 1.0, "missing_game"), (4, "NA", None, None, "bad_value"),
                   (5, "Delta", None, None, "bad_value"), (6, "C:\\", "play", -1.0, None)}


def write_documents(folder, *documents):
    for i, document in enumerate(documents):
        with open(f"{folder}/{i}.json", "w") as f:
            f.write(document)


def test_catalog_import(spark, scratch_dir):
    write_documents(
        scratch_dir, json.dumps({"lastUpdate": "2024-01-01", "data": [
            {"entry_id": 1, "title": "A", "episodes": "12.5", "tags": ["x", "y"], "item_season": {"year": 2001}, "new": 1},
            {"entry_id": 2}]}, indent=2), '{"data": []}', '{"data": [{"title": "B", "entry_id": 3, "sources": []}]}')
    got = {r.item_id: (r.title, r.episodes, r.year, r.num_tags, r.num_sources)
           for r in import_catalog(spark, scratch_dir).collect()}
    assert got == {1: ("A", 12, 2001, 2, 0), 2: (None, None, None, 0, 0), 3: ("B", None, None, 0, 0)}


@pytest.mark.parametrize("bad", ['{"lastUpdate": "2024-01-01"}', '{"data": [{"entry_id": 1}', '{"data": 3}'])
def test_a_broken_catalog_document_fails_the_import(spark, scratch_dir, bad):
    write_documents(scratch_dir, '{"data": [{"entry_id": 1}]}', bad)
    with pytest.raises(Exception, match="(?i)data list|malformed"):
        import_catalog(spark, scratch_dir)
