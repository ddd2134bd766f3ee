"""Jobs that sync the contact database to the directory: end-to-end runs, individual steps and recovery."""
