"""DataFrame-to-DataFrame steps: harmonization, statuses, linkage, reports,
diffs, exclusions, releases and keyed helpers."""
