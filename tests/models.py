"""Sequential reference models: apply requests one at a time, in (ts, seq) order.

They read the same Parquet tables with DuckDB and plain Python, so they share
no code with the Spark jobs they check.
"""

import datetime as dt
from decimal import Decimal

from seatledger.plans.snapshots import CLEAN_REQUEST_LOG_SQL


def requests(con, action):
    rows = con.execute(
        f"""
        WITH ok AS ({CLEAN_REQUEST_LOG_SQL})
        SELECT r.* FROM (SELECT DISTINCT ON (seq) * FROM api_request) r
        JOIN ok ON ok.seq = r.seq AND ok.valid
        WHERE r.action = '{action}' ORDER BY r.ts, r.seq
        """
    ).fetchall()
    cols = [d[0] for d in con.description]
    return [dict(zip(cols, r)) for r in rows]


def create_bookings(con):
    users = {r[0] for r in con.execute("SELECT id FROM app_user").fetchall()}
    seats = {}
    for ssid, st, seat, status, price in con.execute(
        "SELECT id, showtime_id, seat_id, status, price_snapshot FROM showtime_seat"
    ).fetchall():
        seats.setdefault((st, seat), []).append((ssid, status, price))
    taken = {
        c["showtime_seat_id"]
        for (seats_,) in con.execute("SELECT booking_seats FROM booking").fetchall() for c in seats_ or []
        if c and c["status"] == "active"
    }
    out = {}
    for r in requests(con, "book"):
        ids = r["seat_ids"] or []
        if r["user_id"] is None or r["user_id"] not in users:
            out[r["seq"]] = ("unknown_user", None, None)
            continue
        matched = {}
        for s in set(ids):
            for row in seats.get((r["showtime_id"], s), []):
                matched[row[0]] = row
        if len(matched) < len(ids):
            out[r["seq"]] = ("seats_not_found", None, None)
        elif any(st == "booked" or ssid in taken for ssid, st, _ in matched.values()):
            out[r["seq"]] = ("already_booked", None, None)
        else:
            taken.update(matched)
            total = sum((p for _, _, p in matched.values()), Decimal("0.00"))
            out[r["seq"]] = ("created", total, sorted(matched))
    return out


def cancel_bookings(con):
    bookings = {}
    for bid, uid, status, seats in con.execute("SELECT id, user_id, status, booking_seats FROM booking").fetchall():
        bookings[bid] = [uid, status, seats]
    existing = {r[0] for r in con.execute("SELECT id FROM showtime_seat").fetchall()}
    out = {}
    for r in requests(con, "cancel"):
        b = bookings.get(r["booking_id"])
        if b is None or b[0] != r["user_id"]:
            out[r["seq"]] = ("not_found", 0)
        elif b[1] in ("cancelled", "expired"):
            out[r["seq"]] = ("noop", 0)
        else:
            b[1] = "cancelled"
            freed = {c["showtime_seat_id"] for c in b[2] if c["status"] == "active"} & existing
            out[r["seq"]] = ("cancelled", len(freed))
    return out


def apply_payments(con):
    bookings = {}
    for bid, uid, status, total, seats in con.execute(
        "SELECT id, user_id, status, total_price, booking_seats FROM booking"
    ).fetchall():
        bookings[bid] = [uid, status, total, sum(1 for c in seats if c["status"] == "active")]
    used = {r[0] for r in con.execute("SELECT idempotency_key FROM payment").fetchall()}
    out = {}
    for r in requests(con, "pay"):
        b = bookings.get(r["booking_id"])
        if r["idempotency_key"] in used:
            out[r["seq"]] = ("replayed", None, False)
        elif b is None or b[0] != r["user_id"]:
            out[r["seq"]] = ("not_found", None, False)
        elif b[1] != "pending":
            out[r["seq"]] = ("not_pending", None, False)
        elif not r["approved"]:
            used.add(r["idempotency_key"])
            out[r["seq"]] = ("failed", b[2], False)
        else:
            used.add(r["idempotency_key"])
            confirmed = b[3] > 0
            if confirmed:
                b[1] = "confirmed"
            out[r["seq"]] = ("succeeded", b[2], confirmed)
    return out


def register_users(con):
    emails = {r[0] for r in con.execute("SELECT email FROM app_user").fetchall()}
    out = {}
    for r in requests(con, "register"):
        f = r["fields"]
        role = f["role"] if f["role"] is not None else "customer"
        if f["email"] in emails:
            out[r["seq"]] = ("email_taken", None)
        elif (
            any(f[k] is None or len(f[k]) > 255 for k in ("name", "email", "password_hash"))
            or role not in ("customer", "theater_manager", "admin")
        ):
            out[r["seq"]] = ("invalid", None)
        else:
            emails.add(f["email"])
            out[r["seq"]] = ("created", role)
    return out


def schedule_showtimes(con):
    staff = {r[0] for r in con.execute("SELECT id FROM app_user WHERE role IN ('admin', 'theater_manager')").fetchall()}
    movies = {r[0] for r in con.execute("SELECT id FROM movie").fetchall()}
    halls = {r[0] for r in con.execute("SELECT id FROM hall").fetchall()}
    seats = dict(con.execute("SELECT hall_id, count(*) FROM seat GROUP BY 1").fetchall())
    intervals = {}
    for hall, s, e in con.execute("SELECT hall_id, starts_at, ends_at FROM showtime").fetchall():
        intervals.setdefault(hall, []).append((s, e))
    out = {}
    for r in requests(con, "create_showtime"):
        s, e, h = r["starts_at"], r["ends_at"], r["hall_id"]
        if r["user_id"] not in staff:
            out[r["seq"]] = ("forbidden", 0)
        elif None in (r["movie_id"], h, s, e) or r["movie_id"] not in movies or h not in halls or e <= s:
            out[r["seq"]] = ("invalid", 0)
        elif any(s < b and a < e for a, b in intervals.get(h, []) if a is not None and b is not None and b > a):
            out[r["seq"]] = ("overlap", 0)
        else:
            intervals.setdefault(h, []).append((s, e))
            out[r["seq"]] = ("created", seats.get(h, 0))
    return out


def _all_requests(con, actions):
    names = ", ".join(f"'{a}'" for a in actions)
    rows = con.execute(
        f"""
        WITH ok AS ({CLEAN_REQUEST_LOG_SQL})
        SELECT r.* FROM (SELECT DISTINCT ON (seq) * FROM api_request) r
        JOIN ok ON ok.seq = r.seq AND ok.valid
        WHERE r.action IN ({names}) ORDER BY r.ts, r.seq
        """
    ).fetchall()
    cols = [d[0] for d in con.description]
    return [dict(zip(cols, r)) for r in rows]


TICK = dt.timedelta(seconds=5)
TTL = dt.timedelta(seconds=120)
EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def waiting_rooms(con):
    """Admissions as {(showtime, user, admitted_at): (expires_at, source)} and gate {seq: outcome}."""
    users = {r[0]: r[1] for r in con.execute("SELECT id, role FROM app_user").fetchall()}
    shows = {r[0] for r in con.execute("SELECT id FROM showtime").fetchall()}
    queues, tokens, admitted, gate = {}, {}, {}, {}
    events = _all_requests(con, ["join", "leave", "admit", "hold"])

    def pop(show, n, at, source):
        q = queues.get(show, {})
        order = sorted(q.items(), key=lambda kv: (kv[1], str(kv[0])))[:n]
        for user, _ in order:
            del q[user]
            tokens[(show, user)] = at + TTL
            admitted[(show, user, at)] = (at + TTL, source)

    def ticks_before(limit):
        # Fire every tick strictly before ``limit`` (all remaining when None), in time order.
        while True:
            pending = [s for s, q in queues.items() if q]
            if not pending:
                return
            first_join = {s: min(q.values()) for s, q in queues.items() if q}
            nxt = None
            for s in pending:
                t = next_tick[s]
                if nxt is None or t < nxt:
                    nxt = t
            if limit is not None and nxt >= limit:
                return
            for s in pending:
                if next_tick[s] == nxt:
                    pop(s, 10, nxt, "tick")
                    next_tick[s] = nxt + TICK

    next_tick = {}
    for e in events:
        at, show, user = e["ts"], e["showtime_id"], e["user_id"]
        ticks_before(at)
        if e["action"] == "hold":
            q = queues.get(show, {})
            tok = tokens.get((show, user))
            gate[e["seq"]] = "not_admitted" if q and not (tok is not None and at < tok) else "pass"
            continue
        if user is None or user not in users:
            continue
        q = queues.setdefault(show, {})
        was_empty = not q
        if e["action"] == "join":
            if show not in shows:
                continue
            q[user] = at
        elif e["action"] == "leave":
            q.pop(user, None)
        elif e["action"] == "admit":
            if show not in shows or users[user] not in ("admin", "theater_manager"):
                continue
            n = e["batch_size"] if e["batch_size"] else 10
            pop(show, max(n, 0), at, "manual")
        if q and (was_empty or show not in next_tick or next_tick[show] is None):
            secs = (at - EPOCH) / TICK
            k = int(secs) if secs == int(secs) else int(secs) + 1
            if was_empty:
                next_tick[show] = EPOCH + k * TICK
        if not q:
            next_tick[show] = None
    ticks_before(None)
    return admitted, gate


def seat_holds(con, gate):
    """{seq: (outcome, held_at, ended_at)} for hold and release requests."""
    roles = {r[0]: r[1] for r in con.execute("SELECT id, role FROM app_user").fetchall()}
    seats = {}
    for st, seat, status in con.execute("SELECT showtime_id, seat_id, status FROM showtime_seat").fetchall():
        seats[(st, seat)] = seats.get((st, seat), False) or status == "booked"
    live, out = {}, {}
    for e in _all_requests(con, ["hold", "release"]):
        at, key, user = e["ts"], (e["showtime_id"], e["seat_id"]), e["user_id"]
        hold = live.get(key)
        alive = hold is not None and hold[1] <= at < hold[2]
        if user is None or user not in roles:
            out[e["seq"]] = ["unknown_user", None, None]
        elif e["action"] == "hold":
            if gate.get(e["seq"], "pass") == "not_admitted":
                out[e["seq"]] = ["not_admitted", None, None]
            elif key not in seats:
                out[e["seq"]] = ["seat_not_found", None, None]
            elif seats[key]:
                out[e["seq"]] = ["already_booked", None, None]
            elif alive:
                out[e["seq"]] = ["already_held", None, None]
            else:
                live[key] = [user, at, at + dt.timedelta(seconds=600), e["seq"]]
                out[e["seq"]] = ["granted", at, at + dt.timedelta(seconds=600)]
        else:
            if not alive:
                out[e["seq"]] = ["noop", None, None]
            elif user != hold[0] and roles[user] not in ("admin", "theater_manager"):
                out[e["seq"]] = ["forbidden", None, None]
            else:
                out[e["seq"]] = ["released", None, None]
                out[hold[3]][2] = at
                del live[key]
    return {k: tuple(v) for k, v in out.items()}


def append_catalog_rows(con):
    staff = {r[0] for r in con.execute("SELECT id FROM app_user WHERE role IN ('admin', 'theater_manager')").fetchall()}
    cinemas = {r[0] for r in con.execute("SELECT id FROM cinema").fetchall()}
    base = con.execute("SELECT coalesce(max(id), 0) FROM cinema").fetchall()[0][0]
    names = {(c, n) for c, n in con.execute("SELECT cinema_id, name FROM hall").fetchall()}
    out = {}
    too_long = lambda v, n: v is not None and len(v) > n
    for r in _all_requests(con, ["create_cinema", "create_hall", "create_movie"]):
        f, a = r["fields"], r["action"]
        if r["user_id"] not in staff:
            o = "forbidden"
        elif a == "create_cinema":
            bad = f["name"] is None or f["city"] is None or too_long(f["name"], 255) or too_long(f["city"], 100) or too_long(f["address"], 500)
            o = "invalid" if bad else "created"
            if o == "created":
                cinemas.add(base + 1 + r["seq"])
        elif a == "create_hall":
            bad = (r["cinema_id"] is None or f["name"] is None or f["capacity"] is None
                   or too_long(f["name"], 100) or f["capacity"] <= 0 or r["cinema_id"] not in cinemas)
            if bad:
                o = "invalid"
            elif (r["cinema_id"], f["name"]) in names:
                o = "duplicate"
            else:
                o = "created"
                names.add((r["cinema_id"], f["name"]))
        else:
            bad = (f["title"] is None or f["duration_minutes"] is None or too_long(f["title"], 255)
                   or too_long(f["genre"], 100) or f["duration_minutes"] <= 0)
            o = "invalid" if bad else "created"
        out[r["seq"]] = (a, o)
    return out


def _staff(con):
    return {r[0] for r in con.execute("SELECT id FROM app_user WHERE role IN ('admin', 'theater_manager')").fetchall()}


def _in_order(con, *actions):
    found = [(a, r) for a in actions for r in requests(con, a)]
    return sorted(found, key=lambda x: (x[1]["ts"], x[1]["seq"]))


def _table(con, name):
    rows = con.execute(f"SELECT * FROM {name}").fetchall()
    columns = [d[0] for d in con.description]
    return {r[0]: dict(zip(columns, r)) for r in rows}


def patch_catalog_rows(con):
    """Outcomes by seq, and the tables afterwards."""
    limits = {"name": 255, "title": 255, "city": 100, "genre": 100, "address": 500}
    changeable = {
        "cinema": ("name", "city", "address"),
        "hall": ("name", "capacity"),
        "movie": ("title", "duration_minutes", "genre", "release_year"),
    }
    tables = {name: _table(con, name) for name in changeable}
    staff, out = _staff(con), {}
    for action, r in _in_order(con, "patch_cinema", "patch_hall", "patch_movie"):
        kind = action[6:]
        row = tables[kind].get(r[f"{kind}_id"])
        if r["user_id"] not in staff:
            out[r["seq"]] = "forbidden"
        elif row is None:
            out[r["seq"]] = "not_found"
        else:
            fields = r["fields"] or {}
            new = row | {f: fields[f] for f in changeable[kind] if fields.get(f) is not None}
            bad = any(
                len(new[f]) > (100 if (kind, f) == ("hall", "name") else n)
                for f, n in limits.items() if new.get(f) is not None
            ) or any(new.get(f) is not None and new[f] <= 0 for f in ("capacity", "duration_minutes"))
            bad = bad or kind == "hall" and any(
                h["id"] != new["id"] and h["cinema_id"] == new["cinema_id"] and h["name"] == new["name"] is not None
                for h in tables["hall"].values()
            )
            out[r["seq"]] = "invalid" if bad else "updated"
            if not bad:
                tables[kind][row["id"]] = new
    return out, tables


def delete_catalog_rows(con):
    """(outcome, rows removed) by seq, and the ids left in each table."""
    names = ("cinema", "hall", "seat", "movie", "showtime", "showtime_seat", "cinema_manager")
    t = {name: _table(con, name) for name in names}
    claimed = {c["showtime_seat_id"] for b in _table(con, "booking").values() for c in b["booking_seats"] or [] if c}
    staff, out = _staff(con), {}

    def ids(table, column, values):
        return {i for i, row in t[table].items() if row[column] in values}

    for action, r in _in_order(con, "delete_cinema", "delete_hall", "delete_movie", "delete_showtime"):
        kind = action[7:]
        target = r[f"{kind}_id"]
        if r["user_id"] not in staff:
            out[r["seq"]] = ("forbidden", 0)
            continue
        if target not in t[kind]:
            out[r["seq"]] = ("not_found", 0)
            continue
        gone = {name: set() for name in names} | {kind: {target}}
        if kind == "cinema":
            gone["hall"] = ids("hall", "cinema_id", {target})
            gone["cinema_manager"] = ids("cinema_manager", "cinema_id", {target})
        gone["seat"] = ids("seat", "hall_id", gone["hall"])
        gone["showtime_seat"] = ids("showtime_seat", "showtime_id", gone["showtime"])
        blocked = (
            ids("showtime", "hall_id", gone["hall"]) | ids("showtime", "movie_id", gone["movie"])
            | ids("showtime_seat", "seat_id", gone["seat"]) | (gone["showtime_seat"] & claimed)
        )
        if blocked:
            out[r["seq"]] = ("blocked", 0)
            continue
        out[r["seq"]] = ("deleted", sum(map(len, gone.values())))
        for name, removed in gone.items():
            for i in removed:
                del t[name][i]
    return out, {name: set(rows) for name, rows in t.items()}


MINUTE = dt.timedelta(minutes=1)


def roll_forward(con, since):
    """Bookings, payments and cancellations in turn, with a sweep every minute.

    Returns outcomes by seq, expired booking ids, and the statuses of all bookings and seats afterwards.
    """
    roles = dict(con.execute("SELECT id, role FROM app_user").fetchall())
    inventory, status = {}, {}
    for i, show, seat, s, price in con.execute("SELECT id, showtime_id, seat_id, status, price_snapshot FROM showtime_seat").fetchall():
        inventory.setdefault(show, {}).setdefault(seat, []).append((i, price))
        status[i] = s
    show_of = {i: show for show, seats in inventory.items() for rows in seats.values() for i, _ in rows}
    bookings, sold = {}, set()
    for row in _table(con, "booking").values():
        seats = [c for c in row["booking_seats"] or [] if c]
        sold |= {show_of.get(c["showtime_seat_id"]) for c in seats}
        bookings[row["id"]] = {
            "user": row["user_id"], "status": row["status"], "expires": row["expires_at"],
            "seats": [c["showtime_seat_id"] for c in seats if c["status"] == "active" and c["showtime_seat_id"] in status],
        }
    used = {r[0] for r in con.execute("SELECT idempotency_key FROM payment").fetchall()}
    base = max(bookings, default=0) + 1
    columns = "seq, ts, user_id, book_seq, idempotency_key, approved"
    events = [("pay", dict(zip(columns.split(", "), r))) for r in con.execute(f"SELECT DISTINCT {columns} FROM checkout").fetchall()]
    for _, r in events:
        r["booking_id"] = base + r["book_seq"]
    events += _in_order(con, "book", "cancel", "pay", "delete_showtime")
    events.sort(key=lambda e: (e[1]["ts"], e[1]["seq"]))
    out, expired, sweep = {}, set(), since

    def end(booking, now):
        booking["status"] = now
        for seat in booking["seats"]:
            status[seat] = "available"
        booking["seats"] = []

    def run_sweeps(until):
        nonlocal sweep
        while sweep < until:
            for i, b in bookings.items():
                if b["status"] == "pending" and b["expires"] is not None and b["expires"] < sweep:
                    end(b, "expired")
                    expired.add(i)
            sweep += MINUTE

    for action, r in events:
        run_sweeps(r["ts"])
        booking = bookings.get(r.get("booking_id"))
        if action == "delete_showtime":
            if roles.get(r["user_id"]) in ("admin", "theater_manager") and r["showtime_id"] not in sold:
                inventory.pop(r["showtime_id"], None)
            continue
        if action == "book":
            ids = r["seat_ids"] or []
            found = {row[0] for s in set(ids) for row in inventory.get(r["showtime_id"], {}).get(s, [])}
            claimed = {s for b in bookings.values() for s in b["seats"]} if found else set()
            if r["user_id"] not in roles:
                result = "unknown_user"
            elif len(found) < len(ids):
                result = "seats_not_found"
            elif any(status[s] == "booked" or s in claimed for s in found):
                result = "already_booked"
            else:
                result = "created"
                expires = r["ts"] + dt.timedelta(minutes=10)
                bookings[base + r["seq"]] = {"user": r["user_id"], "status": "pending", "expires": expires, "seats": sorted(found)}
                status |= dict.fromkeys(found, "booked")
                sold |= {r["showtime_id"]} if found else set()
        elif action == "pay" and r["idempotency_key"] in used:
            result = "replayed"
        elif booking is None or booking["user"] != r["user_id"]:
            result = "not_found"
        elif action == "cancel":
            result = "cancelled" if booking["status"] in ("pending", "confirmed") else "noop"
            if result == "cancelled":
                end(booking, "cancelled")
        elif booking["status"] != "pending":
            result = "not_pending"
        else:
            used.add(r["idempotency_key"])
            result = ("confirmed" if booking["seats"] else "succeeded") if r["approved"] else "failed"
            if result == "confirmed":
                booking["status"] = "confirmed"
        out[r["seq"]] = result
    run_sweeps(max([since, *[r["ts"] for _, r in events]]) + MINUTE)
    return out, expired, {i: b["status"] for i, b in bookings.items()}, status


def sync_payment_status(con):
    """(stored, reported, refused steps, outcome) by payment id."""
    allowed = {"pending": ("processing", "succeeded", "failed"), "processing": ("succeeded", "failed"), "succeeded": ("refunded",)}

    def leads(a, b):
        return any(s == b or leads(s, b) for s in allowed.get(a, ()))

    stored, now, refused = {i: p["status"] for i, p in _table(con, "payment").items()}, {}, {}
    for e in sorted(_table(con, "payment_event").values(), key=lambda e: (e["occurred_at"], e["id"])):
        i = e["payment_id"]
        before = now.setdefault(i, "pending")
        if e["status"] in allowed.get(before, ()):
            now[i] = e["status"]
        elif e["status"] != before:
            refused[i] = refused.get(i, 0) + 1
    return {
        i: (s, now[i], refused.get(i, 0),
            "same" if s == now[i] else "updated" if leads(s, now[i]) else "behind" if leads(now[i], s) else "conflict")
        for i, s in stored.items() if i in now
    }
