"""Reference deploys and rollbacks that apply changes sequentially to a dict of explicit values."""

from collections import defaultdict
from datetime import datetime

from planledger.model import TARGET_KEY
from tests.support.tables import run_duckdb_query, run_statement


def fold(text):
    return None if text is None else text.rstrip(" ").lower()


def get_target_key(row):
    return tuple(row[column] for column in TARGET_KEY)


class ReferenceLedger:
    """In-memory model of a dataset's explicit (non-inherited) values, live tiers, builds and changes."""

    def __init__(self, data_dir):
        def fetch_rows(name):
            return run_statement(name, data_dir).to_pylist()

        self.values = {
            get_target_key(row): row["value"] for row in fetch_rows("live_values")
        }
        self.tiers = {
            (row["entity_id"], row["setting_name"]) for row in fetch_rows("live_tiers")
        }
        self.builds = run_duckdb_query(
            "FROM builds ORDER BY build_id", data_dir
        ).to_pylist()
        self.changes = defaultdict(list)
        for change in sorted(
            fetch_rows("changes"), key=lambda change: change["detail_id"]
        ):
            self.changes[change["build_id"]].append(change)

    def pending(self):
        pending_builds = (
            b
            for b in self.builds
            if not b["is_deployed"] and not b["date_last_rolled_back"]
        )
        return [build["build_id"] for build in pending_builds]

    def newest_first(self, requested_only=False):
        deployed = [b for b in self.builds if b["is_deployed"]]
        deployed.sort(
            key=lambda b: (b["date_last_deployed"] or datetime.min, b["build_id"])
        )
        selected = (
            b
            for b in reversed(deployed)
            if b["rollback_requested"] or not requested_only
        )
        return [build["build_id"] for build in selected]

    def drift(self, build_id):
        pairs = (
            (c["new_value"], self.values.get(get_target_key(c)))
            for c in self.changes[build_id]
        )
        return sum(
            None not in pair and fold(pair[0]) != fold(pair[1]) for pair in pairs
        )

    def deploy(self, build_id):
        for change in self.changes[build_id]:
            self._apply(change, change["new_value"])

    def undo(self, build_id):
        for change in reversed(self.changes[build_id]):
            self._apply(change, change["old_value"])

    def cascade(self):
        """Run a cascading rollback and return (build ID, outcome, drift count, was unlocked) rows."""
        initial_drift = {
            build_id: self.drift(build_id) for build_id in self.newest_first()
        }
        outcomes = []
        for build_id in initial_drift:
            if drift_count := self.drift(build_id):
                outcomes.append((build_id, "refused", drift_count, False))
            else:
                self.undo(build_id)
                outcomes.append(
                    (build_id, "rolled_back", 0, initial_drift[build_id] > 0)
                )
        return outcomes

    def _apply(self, change, value):
        target_key = get_target_key(change)
        if change["is_tier"]:
            if (change["entity_id"], change["setting_name"]) not in self.tiers:
                return
            if change["operation"] == "update" and target_key not in self.values:
                return
        if value is None:
            self.values.pop(target_key, None)
        else:
            self.values[target_key] = value
