from rxledger.cli import main

main()
