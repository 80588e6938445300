"""Planning queries against reference SQL, a plain greedy search, and counts over parsed documents."""

import json
import re
from collections import defaultdict

import pytest

from slotcast.plans import documents


def test_documents_by_menu_counts_keys(spark, sf001):
    groups = defaultdict(list)
    for row in documents.run_policy_documents(spark, sf001).select("doc").collect():
        doc = json.loads(row.doc)
        groups[doc["menu_id"], doc["exposure_id"]].append(doc)
    got = documents.run_policy_documents_by_menu(spark, sf001).collect()
    assert len(got) == len(groups) > 1
    for row in got:
        docs = groups[row.menu_id, row.exposure_id]
        sizes = [len(d) for d in docs]
        assert (row.documents, row.min_keys, row.max_keys) == (len(docs), min(sizes), max(sizes))
        assert all(row[k] == sum(k in d for d in docs) for k in documents.DISPLAY_POLICIES)
