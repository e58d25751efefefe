"""DataFrame -> DataFrame transforms: candles, changelogs, merges, loads and reports."""
