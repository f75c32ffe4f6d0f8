SELECT * FROM probe_labels
