"""Random decision orders, folded one by one in plain Python, against the aggregated fold."""

import datetime as dt
import random

import pytest

from filegrain import status as S
from filegrain.operators import review as V
from test_review import DECISION_SCHEMA, DETAIL_SCHEMA, T0, detail

STATUSES = [S.NEW, None, S.APPROVED, S.REJECTED, S.AUTO_REJECTED]
REPORTED = ["file_status", "approval_status", "rename_status", "ingestion_status", "current_file_name",
            "rejection_reason", "approved_by", "rejected_by", "renamed_by", "updated_by", "updated_date"]


def one_by_one(files, decisions):
    """States of the named files and the seqs that changed one, each decision applied in turn."""
    names = DETAIL_SCHEMA.replace(",", "").split()[::2]
    state = {f[0]: dict(zip(names, f)) for f in files}
    named, applied = set(), set()
    for seq, action, folder, file, new_name, reason, by, at in sorted(set(decisions), key=lambda d: d[0]):
        if action == "RENAME" and (file is None or not (new_name or "").strip()):
            continue
        for s in state.values():
            if s["detail_id"] != file and not (file is None and s["folder_id"] == folder):
                continue
            named.add(s["detail_id"])
            closed = [S.AUTO_REJECTED] if file else [S.APPROVED, S.REJECTED, S.AUTO_REJECTED]
            if action != "RENAME" and s["file_status"] in closed:
                continue
            applied.add(seq)
            s.update(updated_by=by, updated_date=at)
            if action == "RENAME":
                s.update(current_file_name=new_name.strip(), approval_status=S.APPROVED, rename_status=S.READY,
                         renamed_by=by)
            elif action == "APPROVE":
                s.update(file_status=S.APPROVED, approval_status=S.APPROVED, approved_by=by)
            else:
                default = S.DEFAULT_FILE_REJECT_REASON if file else S.DEFAULT_FOLDER_REJECT_REASON
                s.update(file_status=S.REJECTED, approval_status=S.REJECTED, ingestion_status=S.NOT_REQUIRED,
                         rejection_reason=reason or default, rejected_by=by)
    return {i: tuple(state[i][c] for c in REPORTED) for i in named}, applied


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_orders(spark, seed):
    rng = random.Random(seed)
    files = [detail(i, i % 40, f"f{i}.txt", rng.choice(STATUSES), S.PENDING) for i in range(1, 201)]
    decisions = []
    for seq in range(1, 161):
        file = rng.choice([None, rng.randint(1, 205)])
        decisions.append((seq, rng.choice(["APPROVE", "REJECT", "RENAME"]), file % 40 if file else rng.randint(0, 42),
                          file, rng.choice([None, " ", f" n{seq}.txt "]), rng.choice([None, "", f"because {seq}"]),
                          f"reviewer {seq % 7}", T0 + dt.timedelta(minutes=rng.randint(0, 500))))
    decisions += rng.sample(decisions, 10)
    rng.shuffle(decisions)
    want, applied = one_by_one(files, decisions)
    made = spark.createDataFrame(decisions, DECISION_SCHEMA)
    folded = V.fold_decisions(spark.createDataFrame(files, DETAIL_SCHEMA), made)
    assert {r["detail_id"]: tuple(r[c] for c in REPORTED) for r in folded.collect()} == want
    assert {r["seq"] for r in V.applied_decisions(made, folded).collect()} == applied
