from tablelens.cli import main

main()
