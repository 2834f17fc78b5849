"""Incidents equal those that a plain search through all links finds."""

import re
from collections import defaultdict

from ticketlake import jobs
from ticketlake.operators import incidents
from ticketlake.operators.incidents import linked_tickets
from ticketlake.sources.tables import complaints

ROWS = "TaskListItemID long, ComplaintSummary string"


def plain(rows):
    own, tickets = defaultdict(set), defaultdict(set)
    for ticket, text in rows:
        for x in re.findall(r"(?<![^\W_])[Pp][Oo]-[0-9]{7}(?![^\W_])", text or "") if ticket is not None else ():
            own[ticket].add(x.upper())
            tickets[x.upper()].add(ticket)
    found, seen = {}, set()
    for start in sorted(own):
        group, todo = set(), [start]
        while todo and start not in seen:
            ticket = todo.pop()
            if ticket not in group:
                group.add(ticket)
                todo += [x for reference in own[ticket] for x in tickets[reference]]
        seen |= group
        found |= {x: (start, len(group), sorted(own[x])) for x in group if len(group) > 1}
    return found


def got(df):
    rows = df.collect()
    found = {r.TaskListItemID: (r.incident_id, r.incident_tickets, r.order_references) for r in rows}
    assert len(found) == len(rows)
    return found


def test_made_up_chains_and_near_misses(spark):
    rows = [(k, f"see PO-{k:07d} and po-{k + 1:07d}.") for k in range(20, 60)] + [(k, "hot PO-9999999!") for k in range(100, 400)]
    rows += [(5, "PO-9999999"), (5, "xPO-0000021"), (6, "PO-00000212"), (7, "PO-0000021é"), (None, "PO-0000021"), (8, None), (9, "PO-7777777 PO-7777777"), (-3, "_PO-0000059_")]
    found = got(linked_tickets(spark.createDataFrame(rows + rows[:30], ROWS)))
    assert found == plain(rows)
    assert found[59][:2] == (-3, 41) and found[399][:2] == (5, 301) and 9 not in found


def test_all_tickets(spark, table_dir):
    rows = [(r.TaskListItemID, r.ComplaintSummary) for r in complaints(spark, table_dir).select("TaskListItemID", "ComplaintSummary").collect()]
    found = got(jobs.linked_order_incidents(spark, table_dir))
    assert found and found == plain(rows)


def test_texts_are_searched_once(spark):
    found = linked_tickets(spark.createDataFrame([(1, "PO-0000001"), (2, "PO-0000001")], ROWS))
    assert found.count() == 2
    assert "regexp_extract_all" not in found._jdf.queryExecution().optimizedPlan().toString()


def test_pairs_of_tickets_are_sorted_in_small_partitions(spark, monkeypatch):
    setting, seen = "spark.sql.adaptive.advisoryPartitionSizeInBytes", []
    before = spark.conf.get(setting)
    links = incidents.connected_components
    monkeypatch.setattr(incidents, "connected_components", lambda edges: seen.append(spark.conf.get(setting)) or links(edges))
    assert linked_tickets(spark.createDataFrame([(1, "PO-0000001"), (2, "PO-0000001")], ROWS)).count() == 2
    assert seen == ["4m"] and spark.conf.get(setting) == before
