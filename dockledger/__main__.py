from dockledger.cli import main

main()
