from rosterflow.cli import main

main()
