"""Column expressions shared by the jobs. All run inside the JVM except the
HTML list parser in :mod:`shelfspark.functions.html`."""
