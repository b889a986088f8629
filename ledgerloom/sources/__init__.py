"""Sources and sinks: typed extract readers, delivery-line parsing and the
table store that gives every layer an atomic full refresh."""
