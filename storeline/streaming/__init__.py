"""The incremental update: bronze and silver as restartable streams, gold
as atomically published snapshots, plus stream monitors."""
