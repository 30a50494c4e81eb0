"""Records from arriving files are taken in once, whatever is delivered again and wherever the job stops."""

import json
from shelfwise.streaming.deliveries import read_taken_in, take_in

# Records made up for the test, some of them broken on purpose.
GOOD = {"material_id": 1, "title": "One", "wikipedia": [], "material_url": "https://files.example/1.pdf", "type": "pdf"}
RECORDS = [json.dumps(GOOD), json.dumps({**GOOD, "title": "One\nagain"}), json.dumps(GOOD) + " ", json.dumps({**GOOD, "material_id": 0}),
           '{"material_id": 7, "title": "cut', '{"material_id": 8}', json.dumps({**GOOD, "material_id": 2})]


def test_nothing_delivered(spark, tmp_path):
    (tmp_path / "in").mkdir()
    take_in(spark, str(tmp_path / "in"), str(tmp_path / "out")).awaitTermination()
    assert not (tmp_path / "out" / "records").exists() or read_taken_in(spark, str(tmp_path / "out")).count() == 0
