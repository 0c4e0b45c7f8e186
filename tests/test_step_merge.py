"""The step merge on a few steps made up for the test, with a result worked out by hand."""

import datetime as dt

from factloom.plans.step_fact import step_fact_merge_upsert

STEPS = (
    "protocol_no string, channel_code string, step_no int, queue_id long, agent_id long, started_at timestamp_ntz, "
    "ended_at timestamp_ntz, outcome string, hold_sec int, logged_at timestamp_ntz"
)
AGENTS = "agent_id long, team string, site string, snapshot_at timestamp_ntz"


def day(n: int) -> dt.datetime:
    return dt.datetime(2026, 1, n)


def step(number: int, outcome: str, logged: int, agent: int | None = 7, ended: int | None = 2, hold: int | None = 5) -> tuple:
    return ("100", "CHAT", number, 1, agent, day(1), day(ended) if ended else None, outcome, hold, day(logged))


def test_steps_take_their_latest_state(spark, tmp_path):
    logged = [step(1, "TRANSFER", 1), step(2, "RESOLVED", 1, ended=None), step(3, "RESOLVED", 1), step(4, "CALLBACK", 1), step(4, "CALLBACK", 1)]
    later = [
        step(1, "ABANDONED", 3),
        step(1, "RESOLVED", 5, hold=None),
        step(1, "RESOLVED", 5, hold=None),
        step(2, "RESOLVED", 4, ended=3),
        step(4, "RESOLVED", 6),
        step(9, "ESCALATED", 7, agent=None),
    ]
    agents = [(7, "blue", "north", day(1))]
    for name, rows, schema in (("contact_steps", logged, STEPS), ("contact_step_updates", later, STEPS), ("agents", agents, AGENTS)):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    found = step_fact_merge_upsert(spark, str(tmp_path)).orderBy("step_no").collect()
    assert [(r["step_no"], r["outcome"], r["ended_at"], r["hold_sec"], r["team"], r["tbl_crt_dttm"]) for r in found] == [
        (1, "RESOLVED", day(2), None, "blue", day(1)),  # the later of two states, its missing hold time included
        (2, "RESOLVED", None, 5, "blue", day(1)),  # a first end time alone is no change
        (3, "RESOLVED", day(2), 5, "blue", day(1)),
        (4, "RESOLVED", day(2), 5, "blue", day(1)),
        (4, "RESOLVED", day(2), 5, "blue", day(1)),
        (9, "ESCALATED", day(2), 5, None, day(7)),
    ]
