"""Brute-force reference implementations of the repair rules, used to verify the distributed versions."""


def lift_dips(values):
    """Forward-fill dips within a 5% tolerance.

    Return the values after one pass, the values at convergence, and the number of updates after the first pass.
    """

    def is_small_dip(previous, current, original):
        return (
            None not in (previous, current)
            and 0 < 20 * (previous - current) <= original
        )

    states = [list(values)]
    while len(states) < 2 or states[-1] != states[-2]:
        rows = zip([None, *states[-1]], states[-1], values)
        states.append([row[0] if is_small_dip(*row) else row[1] for row in rows])
    n_later_updates = sum(
        old != new
        for before, after in zip(states[1:], states[2:])
        for old, new in zip(before, after)
    )
    return states[1], states[-1], n_later_updates


def repair_dips_backward_reference(values, floor):
    """Repair each dip, oldest first, by deducting its size from the preceding values, down to `floor`."""

    def deduct(preceding, deficit):
        if not preceding or deficit <= 0:
            return preceding
        adjusted = max(preceding[-1] - deficit, floor)
        return [*deduct(preceding[:-1], deficit - (preceding[-1] - adjusted)), adjusted]

    repaired = list(values[:1])
    for previous, value in zip(values, values[1:]):
        repaired = deduct(repaired, previous - value)
        repaired.append(max(value, repaired[-1]) if value < previous else value)
    return repaired


def compute_removal_passes(snapshots):
    """Return the pass number that removes each snapshot (a dict of member to value), or None if it is kept."""
    removal_passes = [None] * len(snapshots)
    for pass_no in range(1, len(snapshots)):
        latest_values = {}
        for index in [
            index
            for index, removal_pass in enumerate(removal_passes)
            if removal_pass is None
        ]:
            pairs = [
                (latest_values.get(member), value)
                for member, value in snapshots[index].items()
            ]
            if any(None not in pair and pair[1] < pair[0] for pair in pairs):
                removal_passes[index] = pass_no
            latest_values |= snapshots[index]
        if pass_no not in removal_passes:
            break
    return removal_passes
