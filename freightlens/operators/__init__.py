"""DataFrame operators: lines, packages, shipments, reports and audits."""
