"""Run and pair analyses that are split per day must equal one pass over the whole history."""

import random
from datetime import datetime, timedelta

from roadflow.operators.signs import sign_message_periods
from roadflow.operators.speed import jam_onsets_per_link


def _stamp(t: datetime) -> str:
    return t.strftime("%Y-%m-%dT%H:%M:%S")


def _periods(rows):
    out = []
    by_sign = {}
    for r in rows:
        by_sign.setdefault(r[0], []).append(r)
    for sign, rs in by_sign.items():
        rs = sorted(set(rs), key=lambda r: (r[1], r[2] is not None, r[2] or ""))
        cur = None
        for _, t, m in rs:
            if cur is not None and cur[3] == m:
                cur[2], cur[4] = t, cur[4] + 1
            else:
                if cur is not None:
                    out.append(tuple(cur))
                cur = [sign, t, t, m, 1]
        out.append(tuple(cur))
    return sorted(out, key=str)


def test_sign_periods_cross_days(spark):
    rng = random.Random(4)
    base = datetime(2024, 12, 30, 10, 0)
    rows = []
    for sign in ["VMS_1", "VMS_2", None]:
        t = base
        msg = "DRIVE SAFELY"
        for _ in range(300):
            t += timedelta(minutes=rng.choice([5, 5, 5, 60, 600]))
            if rng.random() < 0.05:
                msg = rng.choice(["DRIVE SAFELY", "ACCIDENT AHEAD", None, " ", ""])
            rows.append((sign, _stamp(t), msg))
    rows += rows[:20]  # replayed lines
    df = spark.createDataFrame([(s, 1.3, 103.8, m, t) for s, t, m in rows],
                               "equipment_id string, latitude double, longitude double, message string, logged_at string")
    got = sorted(((r.equipment_id, _stamp(r.first_seen), _stamp(r.last_seen), r.message, r.readings)
                  for r in sign_message_periods(df).collect()), key=str)
    assert got == _periods(rows)


def test_jam_onsets_cross_days(spark):
    rng = random.Random(9)
    base = datetime(2024, 12, 30, 20, 0)
    rows, want = [], {}
    for link in ["L1", "L2", None]:
        t, prev = base, None
        stats = [0, 0, 0, 0.0]
        for _ in range(200):
            t += timedelta(minutes=rng.choice([5, 5, 30, 300]))
            band = rng.choice([1, 2, 3, 5, 7, 2])
            rows.append((_stamp(t), link, band))
            stats[0] += 1
            stats[1] += band < 3
            if prev is not None:
                stats[2] += prev[1] >= 3 and band < 3
                if prev[1] < 3:
                    stats[3] += (t - prev[0]).total_seconds() / 60
            prev = (t, band)
        want[link] = (stats[0], stats[1], stats[2], round(stats[3], 6))
    df = spark.createDataFrame([(t, link, "R", "1", b, "10", "19", "103.8", "1.3", "103.9", "1.4") for t, link, b in rows],
                               "logged_at string, link_id string, road_name string, road_category string, "
                               "speed_band int, minimum_speed string, maximum_speed string, start_lon string, "
                               "start_lat string, end_lon string, end_lat string")
    got = {r.link_id: (r.readings, r.jammed_readings, r.onsets, round(r.jammed_minutes, 6))
           for r in jam_onsets_per_link(df).collect()}
    assert got == want
