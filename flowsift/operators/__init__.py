"""DataFrame-to-DataFrame operators over capture lines, flows and the archive."""
