from heatsieve.cli import main

main()
