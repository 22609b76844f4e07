"""Jobs that analyse the IP address plan and the host graph."""
